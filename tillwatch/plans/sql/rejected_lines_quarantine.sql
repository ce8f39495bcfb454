SELECT arrival_id, invoice_no, stock_code, source_file, fault AS reason,
       NULL::BIGINT AS kept_arrival_id
FROM priced
WHERE fault IS NOT NULL
UNION ALL
SELECT valid.arrival_id, invoice_no, stock_code, valid.source_file, 'duplicate', silver.arrival_id
FROM valid JOIN silver USING (invoice_no, stock_code)
WHERE valid.arrival_id <> silver.arrival_id
