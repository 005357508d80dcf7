SELECT invoice_no, row_id, invoice_date, customer_id, country
FROM {clean_invoice_lines}
QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_no)
