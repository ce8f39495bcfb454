WITH sheet AS (
    SELECT stock_code, count(*) AS entries,
           min(initial_stock) AS lowest_count, max(initial_stock) AS highest_count
    FROM stock_levels
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
),
sold AS (
    SELECT stock_code, sum(quantity)::BIGINT AS units FROM silver GROUP BY stock_code
)
SELECT stock_code, coalesce(entries, 0) AS n_entries, lowest_count, highest_count,
       coalesce(units, 0) AS units_sold,
       CASE WHEN entries IS NULL THEN 'not_listed'
            WHEN highest_count IS NULL THEN 'no_count'
            WHEN highest_count <= 0 THEN 'no_stock'
            WHEN lowest_count <> highest_count THEN 'conflicting_counts'
            WHEN units IS NULL THEN 'never_sold'
       END AS fault
FROM sheet FULL JOIN sold USING (stock_code)
WHERE fault IS NOT NULL
