SELECT * FROM {revenue_monthly_yoy} ORDER BY year, month_number LIMIT 24
