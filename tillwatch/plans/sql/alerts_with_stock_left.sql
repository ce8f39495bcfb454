SELECT window_start, stock_code, reorder.country, units_sold,
       sum(quantity)::BIGINT AS sold_so_far,
       greatest(stock - sold_so_far, 0)::BIGINT AS stock_left,
       stock_left // units_sold AS windows_of_cover
FROM reorder JOIN opening USING (stock_code) JOIN silver USING (stock_code)
WHERE is_alert AND event_time < window_end
GROUP BY window_start, stock_code, reorder.country, units_sold, stock
