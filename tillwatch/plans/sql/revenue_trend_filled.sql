WITH calendar AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT DISTINCT event_time::DATE::TIMESTAMP AS day FROM silver)
),
series AS (
    SELECT minute, coalesce(sum(cents), 0) AS own
    FROM calendar LEFT JOIN silver USING (minute)
    WHERE minute + INTERVAL 1 MINUTE <= (SELECT * FROM watermark)
    GROUP BY minute
)
SELECT minute AS window_start,
       own / 100 AS revenue,
       sum(own) OVER (ORDER BY minute RANGE INTERVAL 14 MINUTE PRECEDING) / 100 AS revenue_15m,
       sum(own) OVER (ORDER BY minute) / 100 AS running_revenue
FROM series
