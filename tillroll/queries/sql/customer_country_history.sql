WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY date_id, sale_id) AS place,
           place - row_number() OVER (PARTITION BY customer_id, country ORDER BY date_id, sale_id) AS island
    FROM fact_sales WHERE customer_id IS NOT NULL AND country IS NOT NULL
)
SELECT customer_id, row_number() OVER runs AS version, country, min(date_id) AS valid_from,
       lead(min(date_id)) OVER runs AS valid_to, count(*) AS n_lines
FROM lines GROUP BY customer_id, country, island
WINDOW runs AS (PARTITION BY customer_id ORDER BY min(place))
