SELECT whole / 100 AS silver_revenue,
       closed / 100 AS closed_revenue,
       waiting / 100 AS open_revenue,
       late / 100 AS late_revenue,
       (20000 * closed + whole) // (2 * nullif(whole, 0)) / 100 AS closed_pct,
       (20000 * waiting + whole) // (2 * nullif(whole, 0)) / 100 AS open_pct,
       (20000 * late + whole) // (2 * nullif(whole, 0)) / 100 AS late_pct
FROM (
    SELECT coalesce(sum(cents), 0) AS whole,
           coalesce(sum(cents) FILTER (NOT is_late AND is_closed), 0) AS closed,
           coalesce(sum(cents) FILTER (NOT is_late AND NOT is_closed), 0) AS waiting,
           coalesce(sum(cents) FILTER (is_late), 0) AS late
    FROM (
        SELECT *, minute + INTERVAL 1 MINUTE <= (SELECT * FROM watermark) AS is_closed
        FROM silver_by_pass
    )
)
