-- The layers as every statement in this folder sees them. Money is held in whole cents.
WITH bronze AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(invoice_date)) AS invoice_date,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at,
        make_timestamp(epoch_us(source_file_modtime)) AS source_file_modtime
    )
    FROM order_events
),
priced AS (
    -- Going through text rounds the product as it is printed.
    SELECT *,
           invoice_date AS event_time,
           customer_id IS NULL AS is_guest,
           coalesce(customer_id::VARCHAR, 'GUEST') AS customer,
           ingested_at::DATE AS pass_date,
           date_trunc('minute', invoice_date) AS minute,
           time_bucket(INTERVAL 2 MINUTE, invoice_date) AS two_minutes,
           (100 * round(
               try_cast((abs(quantity::BIGINT) * unit_price)::VARCHAR AS DECIMAL(38, 20)), 2
           ))::BIGINT AS cents,
           CASE WHEN invoice_no IS NULL THEN 'missing_invoice'
                WHEN invoice_no LIKE 'C%' THEN 'cancellation'
                WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                WHEN coalesce(unit_price, 0) <= 0 OR isnan(unit_price) THEN 'bad_price'
                WHEN replace(coalesce(stock_code, ''), ' ', '') = '' THEN 'blank_stock_code'
                WHEN invoice_date IS NULL THEN 'missing_time'
           END AS fault
    FROM bronze
),
valid AS (
    SELECT * FROM priced WHERE fault IS NULL
),
silver AS (
    SELECT * FROM valid
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY invoice_no, stock_code)
),
watermark AS (
    SELECT max(event_time) - INTERVAL 30 SECOND FROM silver
),
kpi_all AS (
    SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, country, is_guest,
           count(DISTINCT invoice_no) AS n_orders,
           count(*) AS n_lines,
           sum(cents) / 100 AS revenue,
           sum(quantity)::BIGINT AS units_sold,
           (2 * sum(cents) + n_orders) // (2 * n_orders) / 100 AS avg_ticket,
           count(DISTINCT customer) AS n_distinct_customers,
           sum(cents) AS total_cents
    FROM silver
    GROUP BY minute, country, is_guest
),
kpi AS (
    SELECT * FROM kpi_all WHERE window_end <= (SELECT * FROM watermark)
),
minutes AS (
    SELECT window_start, window_end,
           sum(total_cents) / 100 AS gross_revenue,
           sum(n_orders)::BIGINT AS orders_count,
           sum(units_sold)::BIGINT AS units_sold,
           coalesce(sum(n_orders) FILTER (is_guest), 0)::BIGINT AS guest_orders
    FROM kpi
    GROUP BY window_start, window_end
),
reorder_all AS (
    SELECT two_minutes AS window_start, two_minutes + INTERVAL 2 MINUTE AS window_end,
           stock_code, country,
           count(DISTINCT invoice_no) AS n_orders,
           sum(quantity)::BIGINT AS units_sold,
           sum(cents) / 100 AS revenue,
           units_sold >= 12 AND n_orders >= 2 AS is_alert,
           sum(cents) AS total_cents
    FROM silver
    GROUP BY two_minutes, stock_code, country
),
reorder AS (
    SELECT * FROM reorder_all WHERE window_end <= (SELECT * FROM watermark)
),
opening AS (
    SELECT stock_code, coalesce(max(initial_stock), 100)::HUGEINT AS stock
    FROM (SELECT DISTINCT stock_code FROM silver) LEFT JOIN stock_levels USING (stock_code)
    GROUP BY stock_code
),
status AS (
    SELECT stock_code,
           max(description) AS description,
           sum(quantity)::BIGINT AS units_sold_total,
           count(DISTINCT invoice_no) AS orders_count,
           sum(cents) / 100 AS gross_revenue,
           greatest(stock - units_sold_total, 0)::BIGINT AS estimated_stock_left,
           CASE WHEN stock > 0 THEN (20000 * units_sold_total + stock) // (2 * stock) / 100
           END AS stock_consumed_pct,
           CASE WHEN 100 * units_sold_total >= 90 * stock THEN 'CRITICAL'
                WHEN 100 * units_sold_total >= 75 * stock THEN 'HIGH'
                WHEN 100 * units_sold_total >= 50 * stock THEN 'MEDIUM'
                ELSE 'OK'
           END AS alert_level,
           'at least ' || CASE alert_level
               WHEN 'CRITICAL' THEN 90 WHEN 'HIGH' THEN 75 WHEN 'MEDIUM' THEN 50
           END || '% of stock consumed' AS alert_reason,
           max(event_time) AS last_event_time
    FROM silver JOIN opening USING (stock_code)
    GROUP BY stock_code, stock
),
silver_by_pass AS (
    -- Silver delivered one ingest date at a time: is a line's minute closed when it comes?
    SELECT *,
           coalesce(minute + INTERVAL 90 SECOND <= max(event_time) OVER (
               ORDER BY pass_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), false) AS is_late
    FROM silver
),
history_text AS (
    -- In Latin-1 each byte is the code point of its character.
    SELECT line_id, array_to_string(
        [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(csv_bytes), '..')], ''
    ) AS text
    FROM history_lines
),
history_fields AS (
    SELECT line_id, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM history_text
    WHERE text NOT IN (
        '', 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
    )
),
history AS (
    SELECT line_id, fields[1] AS InvoiceNo, fields[2] AS StockCode, fields[3] AS Description,
           try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS Quantity,
           try_strptime(fields[5], '%m/%d/%Y %H:%M') AS InvoiceDate,
           try_cast(regexp_extract(fields[6], '^[+-]?[\d.]+$') AS DOUBLE) AS UnitPrice,
           try_cast(regexp_extract(fields[7], '^[+-]?\d+$') AS BIGINT) AS CustomerID,
           fields[8] AS Country
    FROM history_fields
),
history_silver AS (
    SELECT *, (100 * round((Quantity * UnitPrice)::VARCHAR::DECIMAL(38, 20), 2))::BIGINT AS cents
    FROM history
    WHERE InvoiceNo NOT LIKE 'C%' AND Quantity > 0 AND UnitPrice > 0
        AND replace(StockCode, ' ', '') <> '' AND InvoiceDate IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY InvoiceNo, StockCode)
),
feed_objects AS (
    -- DuckDB would accept a comma before the closing brace.
    SELECT file_name,
           make_timestamp(epoch_us(landed_at))::DATE AS landed_on,
           regexp_full_match(json_text, '[\s\pZ]*') AS is_blank,
           CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{')
                     AND NOT regexp_matches(json_text, ',\s*\}\s*$') THEN json_text
           END AS object
    FROM feed_lines
),
feed AS (
    SELECT *,
           object ->> 'InvoiceNo' AS InvoiceNo,
           object ->> 'StockCode' AS StockCode,
           object ->> 'Description' AS Description,
           try_cast(regexp_extract((object -> 'Quantity'), '^-?\d+$') AS INTEGER) AS Quantity,
           CASE WHEN regexp_matches(object ->> 'InvoiceDate', 'T.*[Z+-]')
                THEN make_timestamp(epoch_us(try_cast(
                    regexp_replace(object ->> 'InvoiceDate', '^(.{16})([Z+-])', '\1:00\2')
                    AS TIMESTAMPTZ
                )))
                ELSE try_cast(object ->> 'InvoiceDate' AS TIMESTAMP)
           END AS InvoiceDate,
           try_cast(regexp_extract((object -> 'UnitPrice'), '^-?\d.*') AS DOUBLE) AS UnitPrice,
           try_cast(regexp_extract((object -> 'CustomerID'), '^-?\d+$') AS INTEGER) AS CustomerID,
           object ->> 'Country' AS Country
    FROM feed_objects
)
