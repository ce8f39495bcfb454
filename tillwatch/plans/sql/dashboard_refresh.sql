SELECT sum(total_cents) / 100 AS revenue_total,
       sum(n_orders)::BIGINT AS orders_total,
       (2 * sum(total_cents) + orders_total) // (2 * orders_total) / 100 AS avg_ticket,
       (SELECT count(*) FROM reorder WHERE is_alert) AS active_alerts
FROM kpi
