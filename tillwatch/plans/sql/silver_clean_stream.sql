SELECT invoice_no, stock_code, description, country, customer AS customer_id, is_guest, quantity,
       unit_price, cents / 100 AS total_amount, event_time, ingested_at AS bronze_ingested_at,
       source_file AS bronze_source_file
FROM silver
