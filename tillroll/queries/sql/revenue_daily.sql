SELECT date_id, rpad(monthname(date_id), 9, ' ') AS month_name, year(date_id)::INT AS year, sum(amount) AS ca_day,
       count(DISTINCT invoice_no) AS nb_orders, count(DISTINCT customer_id) AS nb_customers,
       (ca_day / nb_orders)::DECIMAL(31, 9)::DECIMAL(24, 2) AS avg_basket
FROM {valid_sales} GROUP BY date_id
