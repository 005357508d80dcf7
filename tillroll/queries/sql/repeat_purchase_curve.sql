WITH customers AS (
    SELECT cohort_month, min(date_id) FILTER (date_id > first_day) - first_day AS first_gap,
           DATE '2025-06-18' - first_day AS age
    FROM {customer_sales}
    WHERE date_id <= DATE '2025-06-18'
    GROUP BY customer_id, cohort_month, first_day
), return_days AS (
    SELECT DISTINCT cohort_month, first_gap::INT AS days FROM customers WHERE first_gap IS NOT NULL
), steps AS (
    SELECT cohort_month, days, count(*) AS n_waiting, count(*) FILTER (first_gap = days) AS n_returned
    FROM return_days JOIN customers USING (cohort_month)
    WHERE coalesce(first_gap, age) >= days
    GROUP BY cohort_month, days
)
SELECT *, 1 - product(1 - n_returned / n_waiting) OVER (PARTITION BY cohort_month ORDER BY days) AS repeat_share
FROM steps
