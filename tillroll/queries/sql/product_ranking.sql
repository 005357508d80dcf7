WITH totals AS (
    SELECT product_id, sum(amount) AS revenue, sum(quantity)::BIGINT AS units_sold,
           count(DISTINCT invoice_no) AS nb_orders
    FROM {valid_sales} WHERE quantity > 0 GROUP BY ALL
)
SELECT stock_code, description, category, revenue, units_sold, nb_orders,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM totals JOIN dim_product USING (product_id)
