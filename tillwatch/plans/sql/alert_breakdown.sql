SELECT is_alert,
       count(*) AS n_groups,
       (2000 * count(*) + all_groups) // (2 * all_groups) / 10 AS groups_pct,
       sum(units_sold)::BIGINT AS units_total,
       sum(total_cents) / 100 AS revenue_total
FROM (SELECT *, count(*) OVER () AS all_groups FROM reorder)
GROUP BY is_alert, all_groups
ORDER BY is_alert DESC
