SELECT row_number() OVER (ORDER BY min(row_id)) AS product_id, stock_code,
       arg_min_null(description, row_id) AS description, arg_min(category, row_id) AS category,
       median(unit_price::DECIMAL(24, 6))::DECIMAL(18, 4) AS unit_price, true AS is_active
FROM {clean_invoice_lines} GROUP BY stock_code
