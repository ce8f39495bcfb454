WITH customers AS (
    SELECT CustomerID AS customer_id,
           min(InvoiceDate)::DATE AS first_purchase,
           max(InvoiceDate)::DATE AS last_purchase,
           count(DISTINCT InvoiceNo) AS n_orders,
           sum(cents) / 100 AS revenue,
           count(*) OVER () AS n_customers
    FROM history_silver
    WHERE CustomerID IS NOT NULL
    GROUP BY CustomerID
)
SELECT customer_id, first_purchase, last_purchase,
       (max(last_purchase) OVER () - last_purchase)::INTEGER AS recency_days,
       n_orders, revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // n_customers)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // n_customers)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n_customers)::INTEGER AS m_score
FROM customers
