SELECT window_start, gross_revenue FROM minutes ORDER BY window_start
