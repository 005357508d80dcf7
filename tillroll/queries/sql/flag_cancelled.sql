SELECT row_id, invoiceno AS invoice_no, coalesce(invoiceno LIKE 'C%', false) AS is_cancelled
FROM raw_invoice_lines
