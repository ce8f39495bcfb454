SELECT count(*) AS n_rows,
       count(DISTINCT window_start) AS n_windows,
       sum(total_cents) / 100 AS revenue_total,
       sum(n_orders)::BIGINT AS orders_total,
       sum(n_lines)::BIGINT AS lines_total,
       sum(units_sold)::BIGINT AS units_total
FROM kpi
