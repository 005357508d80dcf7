SELECT date_id, sum(amount) AS ca_day, count(DISTINCT invoice_no) AS nb_orders,
       count(DISTINCT customer_id) AS nb_customers, sum(amount) FILTER (early) AS previous_ca_day,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, created_at < TIMESTAMP '2025-06-01' AS early FROM {valid_sales}) GROUP BY date_id
