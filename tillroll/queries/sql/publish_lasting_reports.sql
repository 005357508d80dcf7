SELECT 'published' AS phase, * FROM (
    WITH fact_sales AS (FROM main.fact_sales WHERE created_at < TIMESTAMP '2025-06-01') FROM {publish_report_views}
)
UNION ALL SELECT 'after_load', * FROM {publish_report_views}
