SELECT *
FROM status
WHERE alert_level <> 'OK'
ORDER BY estimated_stock_left, units_sold_total DESC, stock_code
