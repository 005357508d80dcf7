SELECT row_id - min(row_id) OVER () + 1 + (SELECT coalesce(max(sale_id), 0) FROM fact_sales) AS sale_id,
       invoice_no, invoice_date::DATE AS date_id, product_id, customer_id, customer_key, quantity, lines.unit_price,
       quantity * lines.unit_price::DECIMAL(24, 4) AS total_amount, is_cancelled, lines.country
FROM {clean_invoice_lines} lines
JOIN {merge_dim_product} USING (stock_code)
LEFT JOIN {merge_dim_customer} ON customer_code = customer_id
