SELECT stock_code, description, estimated_stock_left, stock_consumed_pct, units_sold_total,
       alert_level
FROM status
WHERE alert_level <> 'OK'
ORDER BY estimated_stock_left, units_sold_total DESC, stock_code
LIMIT 10
