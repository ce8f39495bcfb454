SELECT stock_code,
       count(*) AS n_dropped,
       sum(cents) / 100 AS revenue_dropped,
       count(*) FILTER (conflicts) AS n_conflicting,
       coalesce(sum(quantity) FILTER (conflicts), 0)::BIGINT AS units_conflicting,
       coalesce(sum(cents) FILTER (conflicts), 0) / 100 AS revenue_conflicting
FROM (
    SELECT stock_code, valid.quantity, valid.cents,
           valid.quantity <> silver.quantity OR valid.unit_price <> silver.unit_price AS conflicts
    FROM valid JOIN silver USING (invoice_no, stock_code)
    WHERE valid.arrival_id <> silver.arrival_id
)
GROUP BY stock_code
