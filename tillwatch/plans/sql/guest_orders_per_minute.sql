SELECT window_start, guest_orders FROM minutes ORDER BY window_start
