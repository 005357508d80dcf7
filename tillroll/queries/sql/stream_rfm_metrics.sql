SELECT customer_id, min(date_id) AS first_order_date, max(date_id) AS last_order_date,
       (DATE '2025-06-18' - last_order_date)::INT AS recency_days, count(DISTINCT invoice_no) AS frequency,
       sum(amount) AS monetary
FROM {feed_lines} WHERE NOT is_cancelled AND customer_id <> '0' GROUP BY customer_id
