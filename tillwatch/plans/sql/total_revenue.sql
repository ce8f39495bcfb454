SELECT sum(total_cents) / 100 AS revenue_total FROM kpi
