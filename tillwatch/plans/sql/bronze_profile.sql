SELECT count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files,
       count(DISTINCT invoice_no) AS n_invoices,
       min(ingested_at) AS first_ingest,
       max(ingested_at) AS last_ingest
FROM bronze
