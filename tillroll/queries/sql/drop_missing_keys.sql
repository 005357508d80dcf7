SELECT * FROM {parse_invoice_lines}
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
