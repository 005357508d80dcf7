SELECT date_trunc('month', date_id)::DATE AS month, category, count(*) AS n_lines,
       count(*) FILTER (NOT is_cancelled) AS n_valid, avg((NOT is_cancelled)::INT) AS valid_share
FROM fact_sales LEFT JOIN dim_product USING (product_id) GROUP BY ALL
