SELECT stock_code, country,
       min(window_start) AS episode_start,
       max(window_end) AS episode_end,
       count(*) AS n_windows,
       sum(units)::BIGINT AS units_sold,
       max(units) AS peak_units
FROM (
    SELECT stock_code, country, window_start, window_end, units_sold AS units,
           epoch_ms(window_start) // 120000
               - row_number() OVER (PARTITION BY stock_code, country ORDER BY window_start) AS run
    FROM reorder
    WHERE is_alert
)
GROUP BY stock_code, country, run
