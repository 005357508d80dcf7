WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM {basket_pairs} WHERE n_both >= 0.08 * (n_a + n_b - n_both)
), reach(product_id, here) AS (
    SELECT product_id, product_id FROM {basket_items}
    UNION SELECT product_id, there FROM reach JOIN links USING (here)
)
SELECT product_id, min(here) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
