SELECT r_score, f_score, m_score, rfm_segment, count(*) AS n_customers FROM {rfm_scores} GROUP BY ALL
