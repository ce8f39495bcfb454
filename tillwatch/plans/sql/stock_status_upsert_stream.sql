SELECT * EXCLUDE (description, stock_consumed_pct, alert_reason) FROM status
