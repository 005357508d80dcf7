SELECT rfm_segment, country, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS customer_share, sum(monetary) AS monetary,
       (sum(count(*)) OVER (PARTITION BY rfm_segment))::BIGINT AS segment_customers
FROM {rfm_scores} LEFT JOIN dim_customer USING (customer_code) GROUP BY rfm_segment, country
