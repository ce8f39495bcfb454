SELECT pass_date AS ingest_date, country,
       count(*) AS n_received,
       count(*) FILTER (fails_at > 2) AS after_invoice,
       count(*) FILTER (fails_at > 3) AS after_quantity,
       count(*) FILTER (fails_at > 4) AS after_price,
       count(*) FILTER (fails_at > 5) AS after_stock_code,
       count(*) FILTER (fails_at > 6) AS after_time,
       count(*) FILTER (is_kept) AS after_dedup,
       count(*) FILTER (is_kept AND is_guest) AS n_guest_kept
FROM (
    SELECT *,
           arrival_id IN (SELECT arrival_id FROM silver) AS is_kept,
           coalesce(list_position([
               'missing_invoice', 'cancellation', 'bad_quantity', 'bad_price', 'blank_stock_code',
               'missing_time'
           ], fault), 7) AS fails_at
    FROM priced
)
GROUP BY pass_date, country
