SELECT * FROM {calendar_days}
WHERE year BETWEEN (SELECT year(min(date_id)) FROM fact_sales) AND (SELECT year(max(date_id)) FROM fact_sales)
