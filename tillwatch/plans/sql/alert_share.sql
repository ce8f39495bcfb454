SELECT is_alert, (2000 * count(*) + all_groups) // (2 * all_groups) / 10 AS groups_pct
FROM (SELECT *, count(*) OVER () AS all_groups FROM reorder)
GROUP BY is_alert, all_groups
ORDER BY is_alert DESC
