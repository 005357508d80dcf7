SELECT grouping(year) = 1 AS all_years, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, year, country, category, sum(amount) AS revenue,
       count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS unique_customers,
       revenue / order_count AS avg_basket
FROM (SELECT *, year(date_id)::INT AS year FROM {category_sales}) GROUP BY CUBE (year, country, category)
