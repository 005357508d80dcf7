WITH counts AS (
    SELECT product_id,
           count(*) FILTER (NOT is_cancelled AND quantity > 0) AS n_purchased,
           count(*) FILTER (is_cancelled) AS n_cancelled,
           coalesce(sum(quantity * unit_price::DECIMAL(24, 4)) FILTER (is_cancelled), 0) AS cancelled_amount
    FROM fact_sales
    GROUP BY product_id
), sold AS (
    SELECT counts.*, category, sum(n_cancelled) OVER peers / sum(n_purchased) OVER peers AS category_rate
    FROM counts LEFT JOIN dim_product USING (product_id)
    WHERE n_purchased > 0
    WINDOW peers AS (PARTITION BY category)
)
SELECT *, n_cancelled / n_purchased AS return_rate,
       (n_cancelled + 50 * category_rate) / (n_purchased + 50) AS adjusted_rate
FROM sold
