SELECT window_start, orders_count FROM minutes ORDER BY window_start
