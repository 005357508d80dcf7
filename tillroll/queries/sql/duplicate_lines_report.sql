SELECT min(sale_id) AS first_sale_id, invoice_no, date_id, product_id, is_cancelled, count(*) AS n_copies,
       (n_copies - 1) * quantity * unit_price::DECIMAL(24, 4) AS excess_amount
FROM fact_sales
GROUP BY invoice_no, date_id, product_id, customer_id, quantity, unit_price, is_cancelled, country
HAVING n_copies > 1
