SELECT * FROM {parse_invoice_lines} WHERE regexp_matches(stock_code, '^[A-Z0-9]{3}')
