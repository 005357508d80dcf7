SELECT coalesce(held.product_id, (SELECT coalesce(max(product_id), 0) FROM dim_product)
           + row_number() OVER (PARTITION BY held.product_id ORDER BY incoming.product_id)) AS product_id,
       stock_code, coalesce(held.description, incoming.description) AS description,
       coalesce(held.category, incoming.category) AS category,
       coalesce(incoming.unit_price, held.unit_price) AS unit_price,
       coalesce(incoming.is_active, held.is_active) AS is_active,
       CASE WHEN held.product_id IS NULL THEN 'inserted' WHEN incoming.product_id IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM dim_product held FULL JOIN {build_dim_product} incoming USING (stock_code)
