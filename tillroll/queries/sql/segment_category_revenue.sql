SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY rfm_segment), 0) AS revenue_share
FROM (
    SELECT coalesce(rfm_segment, 'Guest') AS rfm_segment, category, sum(amount) AS revenue,
           count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS unique_customers
    FROM {category_sales} LEFT JOIN {rfm_scores} ON customer_code = customer_id GROUP BY ALL
)
