SELECT stock_code, median(unit_price::DECIMAL(24, 6))::DECIMAL(18, 4) AS unit_price
FROM {clean_invoice_lines} GROUP BY stock_code
