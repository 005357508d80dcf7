SELECT * EXCLUDE (purpose) FROM {score_snapshots} WHERE purpose = 'today'
