SELECT * FROM {rfm_scores}
