WITH cancelled AS (
    SELECT *, abs(quantity::BIGINT) AS units FROM priced
    WHERE fault = 'cancellation' AND quantity <> 0 AND unit_price > 0 AND NOT isnan(unit_price)
        AND replace(stock_code, ' ', '') <> '' AND event_time IS NOT NULL
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY invoice_no, stock_code)
),
paired AS (
    SELECT undo.*, sale.arrival_id AS sale_id, sale.invoice_no AS sale_invoice_no,
           sale.event_time AS sold_at, sale.quantity AS units_sold, sale.unit_price AS sale_price
    FROM cancelled AS undo
    LEFT JOIN silver AS sale ON sale.customer_id = undo.customer_id
        AND sale.stock_code = undo.stock_code AND sale.event_time <= undo.event_time
    QUALIFY row_number() OVER (PARTITION BY undo.arrival_id ORDER BY sold_at DESC, sale_id DESC) = 1
)
SELECT invoice_no, stock_code, customer_id, event_time AS cancelled_at, units AS units_cancelled,
       sale_invoice_no, sold_at,
       least(units, greatest(0, units_sold + units - sum(units) OVER (
           PARTITION BY sale_id ORDER BY event_time, arrival_id
       )))::BIGINT AS units_matched,
       coalesce((100 * round((units_matched * sale_price)::VARCHAR::DECIMAL(38, 20), 2))::BIGINT, 0)
           / 100 AS revenue_reversed
FROM paired
