SELECT 0::BIGINT AS version, 'CREATE TABLE' AS operation, NULL::DATE AS load_date,
       NULL::BIGINT AS rows_written, 0::BIGINT AS table_rows
UNION ALL
SELECT row_number() OVER by_date, 'STREAMING UPDATE', pass_date, count(*),
       (sum(count(*)) OVER by_date)::BIGINT
FROM priced
GROUP BY pass_date
WINDOW by_date AS (ORDER BY pass_date)
