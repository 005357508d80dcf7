WITH months AS (
    SELECT date_trunc('month', date_id)::DATE AS month, category, sum(amount) AS revenue
    FROM (
        SELECT date_id, category, amount FROM {category_sales}
        UNION ALL SELECT date_id, category, NULL FROM {sales_calendar}, (SELECT DISTINCT category FROM {category_sales})
    )
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY month) AS revenue_prev_month,
       (coalesce(revenue, 0) - revenue_prev_month) / nullif(revenue_prev_month, 0) AS growth_mom,
       if(growth_mom < 0, '#EF4444', '#22C55E') AS trend_color, if(growth_mom < 0, '▼', '▲') AS trend_icon
FROM months
