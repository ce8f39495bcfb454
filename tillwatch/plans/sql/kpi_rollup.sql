SELECT grain, period_start, country,
       count(DISTINCT invoice_no) AS n_orders,
       count(*) AS n_lines,
       sum(cents) / 100 AS revenue,
       sum(quantity)::BIGINT AS units_sold,
       (2 * sum(cents) + n_orders) // (2 * n_orders) / 100 AS avg_ticket,
       count(DISTINCT customer) AS n_distinct_customers
FROM (
    SELECT *,
           unnest(['hour', 'day', 'total']) AS grain,
           unnest([date_trunc('hour', event_time), event_time::DATE::TIMESTAMP, NULL])
               AS period_start
    FROM silver
)
GROUP BY grain, period_start, country
