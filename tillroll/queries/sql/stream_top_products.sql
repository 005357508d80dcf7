SELECT *, rank() OVER (PARTITION BY last_day ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT date_id + later::INT AS last_day, stock_code, sum(amount) AS revenue
    FROM {feed_lines}, range(7) days(later) WHERE NOT is_cancelled AND quantity > 0 GROUP BY ALL
)
QUALIFY revenue_rank <= 10
