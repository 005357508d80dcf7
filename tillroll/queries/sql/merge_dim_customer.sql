WITH incoming AS (
    SELECT *, (SELECT min(date_id) FROM fact_sales WHERE customer_id = customer_code) AS first_sale
    FROM {build_dim_customer}
)
SELECT coalesce(held.customer_key, (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
           + row_number() OVER (PARTITION BY held.customer_key ORDER BY incoming.customer_key)) AS customer_key,
       customer_code, coalesce(held.country, incoming.country) AS country,
       if(held.customer_key IS NULL, incoming.segment, held.segment) AS segment,
       least(held.first_order_date, incoming.first_order_date, first_sale) AS first_order_date,
       CASE WHEN held.customer_key IS NULL THEN 'inserted' WHEN incoming.customer_key IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM dim_customer held FULL JOIN incoming USING (customer_code)
