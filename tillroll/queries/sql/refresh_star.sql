SELECT row_id AS sale_id, invoice_no, invoice_date::DATE AS date_id,
       dense_rank() OVER (ORDER BY first_row) AS product_id, stock_code, customer_id, quantity, unit_price,
       quantity * unit_price::DECIMAL(24, 4) AS total_amount, is_cancelled, country
FROM (SELECT *, min(row_id) OVER (PARTITION BY stock_code) AS first_row FROM {clean_invoice_lines})
