WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 5 MINUTE, true) AS opens
    FROM silver
    WINDOW in_order AS (PARTITION BY invoice_no ORDER BY event_time, stock_code)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY invoice_no ORDER BY event_time, stock_code) AS run
    FROM marked
)
SELECT invoice_no,
       min(event_time) AS first_event_time,
       max(event_time) AS last_event_time,
       first(customer ORDER BY event_time, stock_code) AS customer_id,
       first(country ORDER BY event_time, stock_code) AS country,
       count(*) AS n_lines,
       sum(quantity)::BIGINT AS units_sold,
       sum(cents) / 100 AS revenue
FROM numbered
GROUP BY invoice_no, run
HAVING last_event_time + INTERVAL 5 MINUTE <= (SELECT * FROM watermark)
