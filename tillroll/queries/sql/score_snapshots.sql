-- The scores of today from all sales, and of each past date that a report uses from the sales up to it.
WITH snapshots AS (
    SELECT 'today' AS purpose, DATE '2025-06-18' AS analysis_date
    UNION ALL SELECT 'migration', unnest([DATE '2024-06-18', DATE '2025-06-18'])
    UNION ALL SELECT 'backfill', last_day(unnest(range(DATE '2024-06-01', DATE '2025-06-01', INTERVAL 1 MONTH)))
), measured AS (
    SELECT purpose, analysis_date, customer_id AS customer_code, (analysis_date - max(date_id))::INT AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
    FROM {valid_sales} JOIN snapshots ON date_id <= analysis_date OR purpose = 'today'
    WHERE customer_id <> '0' GROUP BY purpose, analysis_date, customer_id
), placed AS (
    SELECT *, quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) OVER scoring AS edges,
           greatest(count(*) OVER scoring - 1, 1) AS steps,
           row_number() OVER (scoring ORDER BY frequency, customer_code) - 1 AS f_step,
           row_number() OVER (scoring ORDER BY monetary NULLS FIRST, customer_code) - 1 AS m_step
    FROM measured WINDOW scoring AS (PARTITION BY purpose, analysis_date)
), scored AS (
    SELECT *, 5 - len([edge FOR edge IN edges IF round(edge, 6) < recency_days])::INT AS r_score,
           greatest(1, ceil(5 * f_step / steps))::INT AS f_score, greatest(1, ceil(5 * m_step / steps))::INT AS m_score
    FROM placed
)
SELECT customer_code, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_segment, analysis_date, purpose
FROM scored JOIN {segment_grid} USING (r_score, f_score, m_score)
