SELECT * FROM {parse_invoice_lines} WHERE unit_price > 0
