SELECT sum(amount) AS total_revenue, sum(amount) FILTER (date_id >= DATE '2025-06-01') AS revenue_current_month,
       count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       (total_revenue / total_orders)::DECIMAL(31, 9)::DECIMAL(24, 2) AS avg_basket,
       count(DISTINCT product_id) AS distinct_products,
       (total_revenue / nullif(total_customers, 0))::DECIMAL(31, 9)::DECIMAL(24, 2) AS avg_revenue_per_customer
FROM {valid_sales}
