WITH lines AS (
    SELECT date_trunc('month', date_id)::DATE AS month, country, quantity * unit_price::DECIMAL(24, 4) AS amount
    FROM fact_sales
), grid AS (
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM lines),
         (SELECT DISTINCT country FROM lines)
)
SELECT *, lag(net_revenue) OVER (PARTITION BY country ORDER BY month) AS net_revenue_prev_month,
       (coalesce(net_revenue, 0) - net_revenue_prev_month) / nullif(net_revenue_prev_month, 0) AS growth_mom
FROM (SELECT month, country, sum(amount) AS net_revenue FROM (FROM lines UNION ALL BY NAME FROM grid) GROUP BY ALL)
