SELECT analysis_date, count(*) FILTER (rfm_segment = 'Champions') AS champion_count FROM {rfm_scores} GROUP BY ALL
