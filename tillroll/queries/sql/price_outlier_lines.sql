SELECT sale_id, product_id, unit_price,
       (median(unit_price::DECIMAL(24, 6)) OVER (PARTITION BY product_id))::DECIMAL(18, 4) AS median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM fact_sales
QUALIFY median_price > 0 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
