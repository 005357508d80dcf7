SELECT * FROM {revenue_daily} ORDER BY date_id DESC LIMIT 365
