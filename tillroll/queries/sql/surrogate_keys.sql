SELECT row_number() OVER (ORDER BY row_id) AS invoice_key, invoice_no FROM {first_row_per_key}
