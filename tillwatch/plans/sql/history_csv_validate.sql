SELECT fields[1] AS InvoiceNo, fields[2] AS StockCode, fields[3] AS Description,
       fields[4] AS Quantity, fields[5] AS InvoiceDate, fields[6] AS UnitPrice,
       fields[7] AS CustomerID, fields[8] AS Country
FROM history_fields
