SELECT InvoiceDate::DATE AS sale_date, Country AS country, CustomerID IS NULL AS is_guest,
       count(DISTINCT InvoiceNo) AS n_orders,
       count(*) AS n_lines,
       sum(cents) / 100 AS revenue,
       sum(Quantity)::BIGINT AS units_sold
FROM history_silver
GROUP BY ALL
