SELECT 'fact_sales' AS table_name, 'sale_id' AS column_name, 'unique' AS rule,
       count(sale_id) - count(DISTINCT sale_id) AS violations FROM fact_sales
UNION ALL SELECT 'dim_product', 'product_id', 'unique', count(product_id) - count(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'dim_product', 'stock_code', 'unique', count(stock_code) - count(DISTINCT stock_code) FROM dim_product
UNION ALL SELECT 'dim_customer', 'customer_key', 'unique', count(customer_key) - count(DISTINCT customer_key)
          FROM dim_customer
UNION ALL SELECT 'dim_customer', 'customer_code', 'unique', count(customer_code) - count(DISTINCT customer_code)
          FROM dim_customer
UNION ALL SELECT 'fact_sales', 'invoice_no', 'not_null', count(*) - count(invoice_no) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'quantity', 'not_null', count(*) - count(quantity) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'unit_price', 'not_null', count(*) - count(unit_price) FROM fact_sales
UNION ALL SELECT 'dim_product', 'stock_code', 'not_null', count(*) - count(stock_code) FROM dim_product
UNION ALL SELECT 'dim_customer', 'customer_code', 'not_null', count(*) - count(customer_code) FROM dim_customer
UNION ALL SELECT 'fact_sales', 'product_id', 'foreign_key', count(product_id)
          FROM fact_sales ANTI JOIN dim_product USING (product_id)
UNION ALL SELECT 'fact_sales', 'customer_id', 'foreign_key', count(customer_id)
          FROM fact_sales ANTI JOIN dim_customer ON customer_id = customer_code
UNION ALL SELECT 'fact_sales', 'date_id', 'foreign_key', count(*)
          FROM fact_sales WHERE year(date_id) NOT BETWEEN 2009 AND 2026
UNION ALL SELECT 'fact_sales', 'invoice_no', 'max_length', count(*) FROM fact_sales WHERE length(invoice_no) > 20
UNION ALL SELECT 'dim_product', 'stock_code', 'max_length', count(*) FROM dim_product WHERE length(stock_code) > 20
UNION ALL SELECT 'dim_product', 'description', 'max_length', count(*) FROM dim_product WHERE length(description) > 500
