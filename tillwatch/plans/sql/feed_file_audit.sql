SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (is_blank) AS n_blank,
       count(object) AS n_objects,
       n_lines - n_blank - n_objects AS n_broken,
       count(*) FILTER (
           (Quantity IS NULL AND json_type(object, 'Quantity') <> 'NULL')
           OR (InvoiceDate IS NULL AND json_type(object, 'InvoiceDate') <> 'NULL')
           OR (UnitPrice IS NULL AND json_type(object, 'UnitPrice') <> 'NULL')
           OR (CustomerID IS NULL AND json_type(object, 'CustomerID') <> 'NULL')
       ) AS n_unfit,
       count(*) FILTER (NOT list_has_all([
           'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
           'CustomerID', 'Country'
       ], json_keys(object))) AS n_unknown_keys
FROM feed
GROUP BY file_name
