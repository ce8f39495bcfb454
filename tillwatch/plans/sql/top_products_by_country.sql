SELECT event_time::DATE AS sale_date, country,
       row_number() OVER (
           PARTITION BY event_time::DATE, country ORDER BY sum(quantity) DESC, stock_code
       )::INTEGER AS demand_rank,
       stock_code,
       sum(quantity)::BIGINT AS units_sold,
       sum(cents) / 100 AS revenue,
       count(DISTINCT invoice_no) AS n_orders
FROM silver
GROUP BY event_time::DATE, country, stock_code
QUALIFY demand_rank <= 10
