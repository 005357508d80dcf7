WITH days AS (
    SELECT date_id, category, coalesce(sum(amount), 0) AS revenue
    FROM (
        SELECT date_id, category, amount FROM {category_sales}
        UNION ALL SELECT date_id, category, NULL FROM {sales_calendar}, (SELECT DISTINCT category FROM {category_sales})
    )
    GROUP BY ALL
), judged AS (
    SELECT this.*, median(earlier.revenue::DECIMAL(25, 5)) AS baseline
    FROM days this JOIN days earlier ON this.category IS NOT DISTINCT FROM earlier.category
         AND this.date_id - earlier.date_id IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) = 8
)
SELECT *, if(revenue > baseline, 'high', 'low') AS direction
FROM judged WHERE baseline > 0 AND (revenue > 2 * baseline OR 2 * revenue < baseline)
