SELECT stock_code, alert_level,
       min(event_time) AS crossed_at,
       min(running)::BIGINT AS units_at_crossing
FROM (
    SELECT stock_code, event_time,
           sum(quantity) OVER (PARTITION BY stock_code ORDER BY event_time) AS running
    FROM silver
)
JOIN opening USING (stock_code)
JOIN (VALUES ('MEDIUM', 50), ('HIGH', 75), ('CRITICAL', 90)) AS bands(alert_level, share)
    ON 100 * running >= share * stock
GROUP BY stock_code, alert_level
