SELECT year(month)::INT AS year, month(month)::INT AS month_number, rpad(monthname(month), 9, ' ') AS month_name,
       count(*) FILTER (date_id = first_day) AS new_customers,
       count(DISTINCT customer_id) - new_customers AS returning_customers,
       count(DISTINCT customer_id) AS total_customers
FROM {customer_sales} GROUP BY month
