SELECT line_id, if(product_id IS NULL, 'pending', 'loaded') AS status, date_id, product_id, customer_key,
       amount AS total_amount, is_cancelled
FROM {feed_lines} lines
LEFT JOIN {merge_dim_product} products USING (stock_code)
LEFT JOIN dim_customer ON customer_code = customer_id
