SELECT date_id, sum(revenue_prev_month) AS revenue_prev_month FROM {revenue_to_date} GROUP BY ALL
