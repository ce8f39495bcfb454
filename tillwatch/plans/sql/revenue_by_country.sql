SELECT country, sum(total_cents) / 100 AS revenue FROM kpi GROUP BY country
