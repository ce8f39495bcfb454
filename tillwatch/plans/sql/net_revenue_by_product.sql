WITH cancelled AS (
    SELECT * FROM priced
    WHERE fault = 'cancellation' AND quantity <> 0 AND unit_price > 0 AND NOT isnan(unit_price)
        AND replace(stock_code, ' ', '') <> '' AND event_time IS NOT NULL
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY invoice_no, stock_code)
)
SELECT stock_code,
       coalesce(sum(quantity) FILTER (sign = 1), 0)::BIGINT AS units_sold,
       coalesce(sum(cents) FILTER (sign = 1), 0) / 100 AS gross_revenue,
       coalesce(sum(abs(quantity::BIGINT)) FILTER (sign = -1), 0)::BIGINT AS units_cancelled,
       coalesce(sum(cents) FILTER (sign = -1), 0) / 100 AS cancelled_revenue,
       sum(sign * cents) / 100 AS net_revenue
FROM (SELECT *, 1 AS sign FROM silver UNION ALL SELECT *, -1 FROM cancelled)
GROUP BY stock_code
