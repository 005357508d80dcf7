SELECT days.* REPLACE (if(entered.date_id IS NULL, false, entered.is_holiday) AS is_holiday)
FROM {calendar_days} days LEFT JOIN calendar_entries entered ON entered.date_id = days.date_id
WHERE entered.date_id IS NOT NULL OR days.date_id IN (SELECT date_id FROM fact_sales)
