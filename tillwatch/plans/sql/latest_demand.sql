SELECT * EXCLUDE (total_cents)
FROM reorder
ORDER BY window_start DESC, units_sold DESC, stock_code, country NULLS FIRST
LIMIT 20
