WITH sales AS {customer_sales}, ages AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, datediff('month', cohort_month, max(last_month))))::INT AS month_number
    FROM (SELECT *, max(month) OVER () AS last_month FROM sales) GROUP BY cohort_month
), months AS (
    SELECT cohort_month, month_number, cohort_size, coalesce(sum(amount), 0) AS revenue
    FROM ages LEFT JOIN (SELECT *, datediff('month', cohort_month, month) AS month_number FROM sales)
    USING (cohort_month, month_number) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cumulative_revenue,
       (cumulative_revenue / cohort_size)::DECIMAL(31, 9)::DECIMAL(24, 2) AS cumulative_ltv
FROM months
