WITH items AS {basket_items}, pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n_baskets AS n_a, b.n_baskets AS n_b
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.product_id < b.product_id
    GROUP BY ALL HAVING n_both >= 5
)
SELECT *, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
       n_both * (SELECT count(DISTINCT invoice_no) FROM items) / (n_a * n_b) AS lift
FROM pairs
