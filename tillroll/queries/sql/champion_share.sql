SELECT analysis_date, avg((rfm_segment = 'Champions')::INT) AS champion_share FROM {rfm_scores} GROUP BY ALL
