WITH months AS (
    SELECT date_trunc('month', date_id)::DATE AS month, sum(amount) AS revenue,
           count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT product_id) FILTER (quantity > 0) AS products_sold
    FROM {sales_calendar} LEFT JOIN {valid_sales} USING (date_id) GROUP BY ALL
)
SELECT month, revenue, lag(revenue) OVER by_month AS revenue_prev_month,
       (coalesce(revenue, 0) - revenue_prev_month) / nullif(revenue_prev_month, 0) AS growth_mom,
       sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS revenue_ytd,
       lag(revenue, 12) OVER by_month AS revenue_prev_year,
       (coalesce(revenue_ytd, 0) - revenue_prev_year) / nullif(revenue_prev_year, 0) AS growth_yoy,
       order_count, revenue / order_count AS avg_basket,
       lag(revenue / order_count) OVER by_month AS avg_basket_prev_month,
       unique_customers, revenue / nullif(unique_customers, 0) AS revenue_per_customer, products_sold,
       if(growth_mom < 0, '#EF4444', '#22C55E') AS trend_color, if(growth_mom < 0, '▼', '▲') AS trend_icon
FROM months WINDOW by_month AS (ORDER BY month)
