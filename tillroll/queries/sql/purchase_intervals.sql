SELECT customer_id, count(*) AS n_days, arg_min(gap, date_id)::INT AS first_gap, median(gap) AS median_gap,
       max(gap)::INT AS max_gap, (DATE '2025-06-18' - max(date_id))::INT AS recency_days,
       recency_days / median_gap AS overdue_ratio
FROM (
    SELECT *, date_id - lag(date_id) OVER (PARTITION BY customer_id ORDER BY date_id) AS gap
    FROM (SELECT DISTINCT customer_id, date_id FROM {customer_sales})
)
GROUP BY customer_id HAVING n_days > 1
