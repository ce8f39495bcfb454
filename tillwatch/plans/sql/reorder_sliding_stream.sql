SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, stock_code, country,
       count(DISTINCT invoice_no) AS n_orders,
       sum(quantity)::BIGINT AS units_sold
FROM (SELECT *, unnest([minute, minute - INTERVAL 1 MINUTE]) AS window_start FROM silver)
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT * FROM watermark)
GROUP BY window_start, stock_code, country
HAVING units_sold >= 12 AND n_orders >= 2
