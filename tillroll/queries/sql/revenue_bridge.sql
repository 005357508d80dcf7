WITH sold AS (
    SELECT product_id, date_trunc('month', date_id)::DATE AS month, sum(quantity) AS q1, sum(amount) AS r1
    FROM {valid_sales} WHERE quantity > 0 GROUP BY ALL
), compared AS (
    SELECT *, (q1 - q0) * (r0 * 10000)::HUGEINT AS scaled,
           (sign(scaled) * ((2 * abs(scaled) + q0) // (2 * q0)))::BIGINT * 0.0001 AS volume
    FROM sold FULL JOIN (SELECT product_id, (month + INTERVAL 1 YEAR)::DATE AS month, q1 AS q0, r1 AS r0 FROM sold)
    USING (product_id, month)
)
SELECT month, sum(r1) AS revenue, sum(r0) AS revenue_prev_year,
       sum(if(r0 IS NULL, r1, 0)) AS new_effect, sum(if(r1 IS NULL, -r0, 0)) AS lost_effect,
       coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(r1 - r0 - volume), 0) AS price_effect
FROM compared GROUP BY month HAVING count(r1) > 0 AND count(r0) > 0
