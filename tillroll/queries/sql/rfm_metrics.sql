SELECT customer_id, max(date_id) AS last_order_date, (DATE '2025-06-18' - last_order_date)::INT AS recency_days,
       count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary, DATE '2025-06-18' AS analysis_date
FROM {valid_sales} WHERE customer_id IS NOT NULL GROUP BY customer_id
