WITH compaction AS (
    SELECT max(pass_date) FROM (SELECT DISTINCT pass_date FROM silver ORDER BY pass_date LIMIT 3)
)
SELECT reader,
       if(reader = 'new', greatest(pass_date, (SELECT * FROM compaction)), pass_date) AS pass_date,
       stock_code,
       count(*) AS n_lines,
       sum(quantity)::BIGINT AS units_sold,
       sum(cents) / 100 AS revenue
FROM (SELECT *, unnest(['existing', 'new']) AS reader FROM silver)
GROUP BY ALL
