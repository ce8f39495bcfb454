SELECT minute AS window_start, country, is_guest,
       count(DISTINCT invoice_no) AS n_orders,
       count(*) AS n_lines,
       sum(cents) / 100 AS revenue,
       sum(quantity)::BIGINT AS units_sold
FROM silver_by_pass
WHERE NOT is_late AND minute + INTERVAL 1 MINUTE <= (SELECT * FROM watermark)
GROUP BY minute, country, is_guest
