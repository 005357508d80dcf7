SELECT customer_id, frequency,
       greatest(1, ceil(round(5 * percent_rank() OVER (ORDER BY frequency, customer_id), 12)))::INT AS bin
FROM {rfm_metrics}
