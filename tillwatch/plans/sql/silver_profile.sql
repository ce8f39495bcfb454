SELECT count(*) AS n_rows,
       count(*) FILTER (is_guest) AS n_guest_rows,
       sum(cents) / 100 AS sum_amount,
       (2 * sum(cents) + n_rows) // (2 * n_rows) / 100 AS avg_amount,
       count(DISTINCT country) AS n_countries,
       count(DISTINCT stock_code) AS n_products,
       min(event_time) AS first_event,
       max(event_time) AS last_event
FROM silver
