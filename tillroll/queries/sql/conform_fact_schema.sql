SELECT sale_id, invoice_no, date_id, product_id, customer_id, customer_key, quantity, unit_price,
       quantity * unit_price::DECIMAL(24, 4) AS total_amount, is_cancelled, sales.country, sales.created_at
FROM fact_sales sales LEFT JOIN dim_customer ON customer_code = customer_id
