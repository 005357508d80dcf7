SELECT grouping(country) = 1 AS is_total, country,
       count(DISTINCT [customer_id]) FILTER (date_id >= DATE '2025-03-20') AS active_customers,
       count(DISTINCT customer_id) FILTER (date_id >= DATE '2025-03-20') AS known_customers
FROM {valid_sales} GROUP BY ROLLUP (country)
