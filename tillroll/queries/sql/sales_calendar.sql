SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id FROM {valid_sales}
