SELECT analysis_date, count(*) AS n_customers, count(*) FILTER (rfm_segment = 'Champions') AS champion_count,
       champion_count / n_customers AS champion_share,
       sum(monetary) FILTER (rfm_segment = 'Champions') AS champion_monetary
FROM {score_snapshots} WHERE purpose = 'backfill' GROUP BY analysis_date
