WITH lines AS (
    SELECT CustomerID, cents,
           date_trunc('month', InvoiceDate)::DATE AS month,
           date_trunc('month', min(InvoiceDate) OVER (PARTITION BY CustomerID))::DATE AS cohort_month
    FROM history_silver
    WHERE CustomerID IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT CustomerID) AS cohort_size FROM lines GROUP BY cohort_month
),
grid AS (
    SELECT *, unnest(range(1 + date_diff('month', cohort_month, (SELECT max(month) FROM lines))))
        AS months_since
    FROM cohorts
)
SELECT grid.cohort_month, months_since::INTEGER AS months_since, cohort_size,
       count(DISTINCT CustomerID) AS active_customers,
       coalesce(sum(cents), 0) / 100 AS revenue,
       (20000 * active_customers + cohort_size) // (2 * cohort_size) / 100 AS retention_pct
FROM grid
LEFT JOIN lines ON lines.cohort_month = grid.cohort_month
    AND date_diff('month', lines.cohort_month, month) = months_since
GROUP BY grid.cohort_month, months_since, cohort_size
