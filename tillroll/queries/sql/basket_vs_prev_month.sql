WITH sales AS {category_sales}, days AS (
    SELECT date_id, category, count(DISTINCT invoice_no) AS order_count, sum(amount) / order_count AS avg_basket
    FROM (FROM sales UNION ALL BY NAME FROM {sales_calendar}, (SELECT DISTINCT category FROM sales))
    GROUP BY date_id, category
), months AS (
    SELECT date_trunc('month', date_id) AS month, category, sum(amount) / count(DISTINCT invoice_no) AS basket
    FROM sales GROUP BY ALL
)
SELECT days.*, basket AS avg_basket_prev_month
FROM days LEFT JOIN months ON months.category IS NOT DISTINCT FROM days.category
     AND month + INTERVAL 1 MONTH = date_trunc('month', date_id)
