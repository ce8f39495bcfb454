SELECT window_start, units_sold FROM minutes ORDER BY window_start
