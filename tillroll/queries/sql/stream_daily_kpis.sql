SELECT date_id, sum(amount) AS ca_day, count(DISTINCT invoice_no) AS nb_orders,
       count(DISTINCT customer_id) AS nb_customers, (ca_day / nb_orders)::DECIMAL(31, 9)::DECIMAL(24, 2) AS avg_basket
FROM {feed_lines} WHERE NOT is_cancelled GROUP BY date_id
