SELECT * EXCLUDE (total_cents)
FROM kpi
ORDER BY window_start DESC, country NULLS FIRST, is_guest
LIMIT 20
