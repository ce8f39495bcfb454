WITH lines AS (
    SELECT cents,
           minute + INTERVAL 1 MINUTE AS window_end,
           max(event_time) OVER () AS latest,
           max(event_time) OVER (
               ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM silver
),
judged AS (
    SELECT delay_seconds, cents,
           CASE WHEN window_end + to_seconds(delay_seconds) <= front THEN 'late'
                WHEN window_end + to_seconds(delay_seconds) > latest THEN 'open'
           END AS kind
    FROM (VALUES (0), (30), (300), (3600), (86400)) AS delays(delay_seconds)
    LEFT JOIN lines ON true
)
SELECT delay_seconds,
       count(*) FILTER (kind = 'late') AS late_lines,
       coalesce(sum(cents) FILTER (kind = 'late'), 0) / 100 AS late_revenue,
       count(*) FILTER (kind = 'open') AS open_lines,
       coalesce(sum(cents) FILTER (kind = 'open'), 0) / 100 AS open_revenue
FROM judged
GROUP BY delay_seconds
