SELECT date_trunc('hour', invoice_date) AS hour_start, country, count(*) AS n_lines, sum(amount) AS revenue
FROM {feed_lines} WHERE NOT is_cancelled AND sent_at <= invoice_date + INTERVAL 2 HOUR GROUP BY ALL
