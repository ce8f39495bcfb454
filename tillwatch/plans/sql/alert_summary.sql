SELECT count(*) AS n_rows,
       count(DISTINCT window_start) AS n_windows,
       sum(total_cents) / 100 AS revenue_total,
       count(*) FILTER (is_alert) AS active_alerts
FROM reorder
