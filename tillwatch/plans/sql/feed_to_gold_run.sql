WITH clean AS (
    SELECT *,
           (100 * round((Quantity * UnitPrice)::VARCHAR::DECIMAL(38, 20), 2))::BIGINT AS cents,
           date_trunc('minute', InvoiceDate) AS minute,
           time_bucket(INTERVAL 2 MINUTE, InvoiceDate) AS two_minutes
    FROM feed
    WHERE InvoiceNo NOT LIKE 'C%' AND Quantity > 0 AND UnitPrice > 0
        AND replace(StockCode, ' ', '') <> '' AND InvoiceDate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY InvoiceNo, StockCode
        ORDER BY InvoiceDate, Quantity, UnitPrice, CustomerID NULLS FIRST, Country NULLS FIRST
    )
)
SELECT 'bronze' AS layer, Country AS country, count(*) AS n_rows,
       NULL::BIGINT AS units_sold, NULL::DOUBLE AS revenue
FROM feed
WHERE NOT is_blank
GROUP BY Country
UNION ALL
SELECT 'silver', Country, count(*), sum(Quantity)::BIGINT, sum(cents) / 100
FROM clean
GROUP BY Country
UNION ALL
SELECT 'kpi', Country, count(DISTINCT (minute, CustomerID IS NULL)),
       sum(Quantity)::BIGINT, sum(cents) / 100
FROM clean
WHERE minute + INTERVAL 90 SECOND <= (SELECT max(InvoiceDate) FROM clean)
GROUP BY Country
UNION ALL
SELECT 'reorder', Country, count(DISTINCT (two_minutes, StockCode)),
       sum(Quantity)::BIGINT, sum(cents) / 100
FROM clean
WHERE two_minutes + INTERVAL 150 SECOND <= (SELECT max(InvoiceDate) FROM clean)
GROUP BY Country
