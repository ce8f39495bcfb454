SELECT minute AS window_start, country, is_guest,
       count(DISTINCT invoice_no) AS n_orders,
       count(*) AS n_lines,
       sum(cents) / 100 AS revenue,
       sum(quantity)::BIGINT AS units_sold,
       min(pass_date) AS first_pass,
       max(pass_date) AS last_pass,
       count(DISTINCT pass_date) - 1 AS n_revisions
FROM silver
GROUP BY minute, country, is_guest
