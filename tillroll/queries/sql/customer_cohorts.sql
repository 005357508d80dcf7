SELECT DISTINCT customer_id, cohort_month FROM {customer_sales}
