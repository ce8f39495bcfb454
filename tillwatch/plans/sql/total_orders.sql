SELECT sum(n_orders)::BIGINT AS orders_total FROM kpi
