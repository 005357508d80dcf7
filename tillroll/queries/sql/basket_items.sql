SELECT *, count(*) OVER (PARTITION BY product_id) AS n_baskets
FROM (SELECT DISTINCT invoice_no, product_id FROM {valid_sales} WHERE quantity > 0)
