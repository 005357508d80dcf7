WITH totals AS (
    SELECT date_trunc('month', date_id)::DATE AS month, country, product_id, stock_code,
           sum(amount) AS revenue, sum(quantity)::BIGINT AS units_sold
    FROM {valid_sales} JOIN dim_product USING (product_id) WHERE quantity > 0 GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month, country ORDER BY revenue DESC) AS revenue_rank FROM totals
)
SELECT this.* EXCLUDE (product_id), earlier.revenue_rank AS prev_rank
FROM ranked this LEFT JOIN ranked earlier ON earlier.month = this.month - INTERVAL 1 MONTH
     AND earlier.country IS NOT DISTINCT FROM this.country AND earlier.product_id = this.product_id
WHERE this.revenue_rank <= 10
