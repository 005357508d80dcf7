SELECT customer_code, country, scored.* EXCLUDE (analysis_date), rfm_segment
FROM {rfm_ntile_scores} scored
JOIN {segment_grid} USING (r_score, f_score, m_score)
JOIN dim_customer ON customer_code = customer_id
