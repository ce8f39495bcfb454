SELECT window_start, country,
       sum(kpi_cents) / 100 AS kpi_revenue,
       sum(reorder_cents) / 100 AS reorder_revenue,
       (coalesce(sum(kpi_cents), 0) - coalesce(sum(reorder_cents), 0)) / 100 AS gap
FROM (
    SELECT time_bucket(INTERVAL 2 MINUTE, window_start) AS window_start, country,
           total_cents AS kpi_cents, NULL AS reorder_cents
    FROM kpi
    UNION ALL
    SELECT window_start, country, NULL, total_cents FROM reorder
)
GROUP BY window_start, country
