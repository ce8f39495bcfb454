SELECT * EXCLUDE (total_cents, is_alert)
FROM reorder
WHERE is_alert
ORDER BY units_sold DESC, window_start, stock_code, country NULLS FIRST
LIMIT 10
