WITH scores AS (FROM {score_snapshots} WHERE purpose = 'migration'), moves AS (
    SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, later.rfm_segment AS to_segment,
           coalesce(later.monetary, 0) - coalesce(earlier.monetary, 0) AS change
    FROM (FROM scores WHERE year(analysis_date) = 2025) later
    LEFT JOIN (FROM scores WHERE year(analysis_date) = 2024) earlier USING (customer_code)
)
SELECT from_segment, to_segment, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share, sum(change) AS monetary_change
FROM moves GROUP BY from_segment, to_segment
