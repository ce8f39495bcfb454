SELECT * FROM bronze ORDER BY ingested_at DESC, arrival_id DESC LIMIT 5
