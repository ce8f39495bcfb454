SELECT invoice_no, stock_code, count(*) AS n_rows FROM valid GROUP BY ALL HAVING n_rows > 1
