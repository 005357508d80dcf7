WITH items AS {basket_items}, twos AS (
    SELECT x.invoice_no, x.product_id AS a, y.product_id AS b
    FROM items x JOIN items y ON x.invoice_no = y.invoice_no AND x.product_id < y.product_id
    QUALIFY count(*) OVER (PARTITION BY a, b) >= 20
), threes AS (
    SELECT x.*, y.b AS c FROM twos x JOIN twos y USING (invoice_no, a) WHERE x.b < y.b
    QUALIFY count(*) OVER (PARTITION BY a, x.b, y.b) >= 20
), fours AS (
    SELECT x.*, y.c AS d FROM threes x JOIN threes y USING (invoice_no, a, b) WHERE x.c < y.c
    QUALIFY count(*) OVER (PARTITION BY a, b, x.c, y.c) >= 20
)
SELECT [a, b] AS product_ids, 2 AS n_products, count(*) AS n_baskets FROM twos GROUP BY a, b
UNION ALL SELECT [a, b, c], 3, count(*) FROM threes GROUP BY a, b, c
UNION ALL SELECT [a, b, c, d], 4, count(*) FROM fours GROUP BY a, b, c, d
