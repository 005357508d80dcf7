SELECT 'v_ca_daily' AS view_name, count(*) AS n_rows, sum(ca_day) AS control_total FROM {revenue_daily}
UNION ALL SELECT 'v_ca_monthly', count(*), sum(ca_month) FROM {revenue_monthly_yoy}
UNION ALL SELECT 'v_top_products', count(*), sum(revenue) FROM {product_ranking}
UNION ALL SELECT 'v_customer_type_monthly', count(*), sum(total_customers)::BIGINT FROM {customer_type_monthly}
UNION ALL SELECT 'v_rfm_current', count(*), sum(monetary) FROM {rfm_current}
UNION ALL SELECT 'v_cohort_retention', count(*), sum(active_customers)::BIGINT FROM {cohort_retention}
UNION ALL SELECT 'v_ltv_cohort', count(*), sum(total_revenue) FROM {cohort_ltv}
UNION ALL SELECT 'v_kpis_summary', count(*), sum(total_revenue) FROM {kpi_summary}
