WITH visits AS (SELECT DISTINCT customer_id, date_id AS day FROM {customer_sales})
SELECT date_id, count(*) FILTER (day = date_id) AS customers_today, count(DISTINCT customer_id) AS active_customers
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date_id FROM visits)
LEFT JOIN visits ON day BETWEEN date_id - 90 AND date_id
GROUP BY date_id
