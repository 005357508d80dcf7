SELECT *, (ntile(5) OVER (ORDER BY recency_days, customer_id))::INT AS r_score,
       (ntile(5) OVER (ORDER BY frequency DESC, customer_id))::INT AS f_score,
       (ntile(5) OVER (ORDER BY monetary DESC NULLS FIRST, customer_id))::INT AS m_score
FROM {rfm_metrics}
