SELECT min_units, min_orders,
       count(stock_code) AS n_alerts,
       count(DISTINCT stock_code) AS n_products,
       coalesce(sum(units_sold), 0)::BIGINT AS units_flagged
FROM (
    SELECT *, unnest([1, 2, 3, 5]) AS min_orders FROM (SELECT unnest([6, 12, 24, 48]) AS min_units)
)
LEFT JOIN reorder ON units_sold >= min_units AND n_orders >= min_orders
GROUP BY min_units, min_orders
