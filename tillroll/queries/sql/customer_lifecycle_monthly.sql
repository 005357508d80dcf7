WITH active AS (SELECT DISTINCT customer_id, month, cohort_month FROM {customer_sales}), states AS (
    SELECT month, cohort_month IS NOT NULL AS present, month = cohort_month AS newcomer, was IS NOT NULL AS previously
    FROM active FULL JOIN (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was FROM active)
    USING (customer_id, month)
)
SELECT month, count(*) FILTER (present) AS n_active, count(*) FILTER (newcomer) AS n_new,
       count(*) FILTER (present AND previously) AS n_retained,
       count(*) FILTER (present AND NOT previously AND NOT newcomer) AS n_reactivated,
       count(*) FILTER (previously AND NOT present) AS n_lapsed
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active)
LEFT JOIN states USING (month) GROUP BY month
