SELECT is_guest, sum(total_cents) / 100 AS revenue, sum(n_orders)::BIGINT AS n_orders
FROM kpi
GROUP BY is_guest
