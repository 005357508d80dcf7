SELECT sales.*, category FROM {valid_sales} sales LEFT JOIN dim_product USING (product_id)
