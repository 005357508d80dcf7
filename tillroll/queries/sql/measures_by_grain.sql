SELECT grain, date_trunc(grain, date_id)::DATE AS period_start, country, sum(amount) AS revenue,
       count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) FILTER (quantity > 0) AS products_sold,
       revenue / nullif(unique_customers, 0) AS revenue_per_customer
FROM {valid_sales}, unnest(['day', 'month', 'quarter', 'year']) grains(grain)
GROUP BY grain, period_start, country
