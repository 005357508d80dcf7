SELECT row_number() OVER (ORDER BY min(row_id)) AS customer_key, customer_id AS customer_code,
       arg_min_null(country, row_id) AS country, 'Unknown' AS segment,
       min(invoice_date)::DATE AS first_order_date, true AS is_active
FROM {clean_invoice_lines} WHERE customer_id IS NOT NULL GROUP BY customer_id
