SELECT cohort_month, month AS activity_month, datediff('month', cohort_month, month)::INT AS month_number,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       (100 * active_customers / cohort_size)::DECIMAL(31, 9)::DECIMAL(4, 1) AS retention_rate
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM {customer_sales})
GROUP BY cohort_month, month, cohort_size
