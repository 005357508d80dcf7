SELECT row_id AS sale_id, invoice_no, invoice_date::DATE AS date_id, product_id, customer_id, customer_key,
       quantity, lines.unit_price, is_cancelled, lines.country
FROM {clean_invoice_lines} lines
JOIN dim_product USING (stock_code)
LEFT JOIN dim_customer ON customer_code = customer_id
