SELECT date_trunc('month', date_id)::DATE AS month, sum(amount) AS net_revenue,
       sum(amount - valid) AS cancelled_amount, sum(valid) AS revenue,
       sum(if(customer_id IS NULL, 0, valid)) AS customer_revenue,
       sum(if(customer_id IS NULL, valid, 0)) AS guest_revenue,
       sum(if(quantity > 0 AND known, valid, 0)) AS ranked_revenue,
       sum(if(quantity > 0 AND NOT known, valid, 0)) AS unknown_product_revenue,
       sum(if(quantity < 0, valid, 0)) AS negative_quantity_amount
FROM (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(24, 4), 0) AS amount, if(is_cancelled, 0, amount) AS valid,
           product_id IN (SELECT product_id FROM dim_product) AS known
    FROM fact_sales
)
GROUP BY ALL
