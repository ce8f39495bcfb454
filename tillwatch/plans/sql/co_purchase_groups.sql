WITH RECURSIVE lines AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS invoices FROM silver
),
links AS (
    SELECT one.stock_code, other.stock_code AS partner
    FROM lines AS one JOIN lines AS other USING (invoice_no)
    GROUP BY one.stock_code, other.stock_code, one.invoices, other.invoices
    HAVING count(*) >= 3 AND 5 * count(*) >= greatest(one.invoices, other.invoices)
),
reach(stock_code, origin) AS (
    SELECT DISTINCT stock_code, stock_code FROM lines
    UNION
    SELECT partner, origin FROM reach JOIN links USING (stock_code) WHERE origin < partner
)
SELECT stock_code, min(origin) AS group_code, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY stock_code
