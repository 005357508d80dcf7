SELECT date_id, country, sum(amount) AS revenue
FROM (
    SELECT date_id, country, amount FROM {valid_sales}
    UNION ALL SELECT date_id, country, NULL FROM {sales_calendar}, (SELECT DISTINCT country FROM {valid_sales})
)
GROUP BY ALL
