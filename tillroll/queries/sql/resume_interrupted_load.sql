WITH lines AS {clean_invoice_lines}
SELECT 'after_stop' AS phase, 'fact_sales' AS table_name, count(*) AS n_rows, count(DISTINCT invoice_no) AS n_codes
FROM fact_sales
UNION ALL SELECT 'after_stop', 'dim_product', count(*), count(DISTINCT stock_code) FROM dim_product
UNION ALL SELECT 'after_stop', 'dim_customer', count(*), count(DISTINCT customer_code) FROM dim_customer
UNION ALL SELECT 'after_restart', 'fact_sales', count(*), count(DISTINCT invoice_no) FROM lines
UNION ALL SELECT 'after_restart', 'dim_product', count(DISTINCT stock_code), count(DISTINCT stock_code) FROM lines
UNION ALL SELECT 'after_restart', 'dim_customer', count(DISTINCT customer_id), count(DISTINCT customer_id) FROM lines
