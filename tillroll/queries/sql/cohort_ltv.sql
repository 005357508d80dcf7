SELECT cohort_month, count(DISTINCT customer_id) AS nb_customers, sum(amount) AS total_revenue,
       (total_revenue / nb_customers)::DECIMAL(31, 9)::DECIMAL(24, 2) AS avg_ltv,
       (total_revenue / count(amount))::DECIMAL(31, 9)::DECIMAL(24, 2) AS avg_order_value,
       count(DISTINCT invoice_no) // nb_customers AS avg_orders_per_customer
FROM {customer_sales} GROUP BY cohort_month
