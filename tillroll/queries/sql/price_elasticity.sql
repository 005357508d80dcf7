SELECT product_id, count(*) AS n_lines, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept, regr_r2(ln(quantity), ln(unit_price)) AS r_squared
FROM {valid_sales} WHERE quantity > 0 AND unit_price > 0
GROUP BY product_id HAVING n_lines >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
