SELECT day::DATE AS date_id, isodow(day)::INT AS day_of_week, rpad(dayname(day), 9, ' ') AS day_name,
       week(day)::INT AS week_number, month(day)::INT AS month_number, rpad(monthname(day), 9, ' ') AS month_name,
       quarter(day)::INT AS quarter, year(day)::INT AS year, isodow(day) > 5 AS is_weekend, false AS is_holiday
FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) days(day)
