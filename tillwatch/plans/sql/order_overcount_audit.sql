SELECT country,
       count(DISTINCT (invoice_no, minute, is_guest)) AS summed_orders,
       count(DISTINCT invoice_no) AS true_orders,
       summed_orders - true_orders AS overcount,
       (2 * sum(cents) + summed_orders) // (2 * summed_orders) / 100 AS reported_ticket,
       (2 * sum(cents) + true_orders) // (2 * true_orders) / 100 AS true_ticket
FROM silver
WHERE minute + INTERVAL 1 MINUTE <= (SELECT * FROM watermark)
GROUP BY country
