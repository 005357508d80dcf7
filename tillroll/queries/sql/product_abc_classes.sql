WITH placed AS (
    SELECT product_id, revenue, row_number() OVER best_first AS position,
           sum(revenue) OVER best_first AS through, sum(revenue) OVER () AS whole
    FROM (SELECT product_id, sum(amount) AS revenue FROM {valid_sales} WHERE quantity > 0 GROUP BY ALL)
    WHERE revenue > 0 WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, through / whole AS cumulative_share,
       CASE WHEN through - revenue < 0.8 * whole THEN 'A' WHEN through - revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM placed
