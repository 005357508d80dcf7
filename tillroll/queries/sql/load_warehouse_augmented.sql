WITH counts AS (
    SELECT (SELECT count(*) FROM raw_invoice_lines) AS "read", count(*) AS clean,
           round_even(count(*) FILTER (NOT is_cancelled) / 10, 0)::BIGINT AS synthetic,
           count(DISTINCT stock_code) AS dim_product, count(DISTINCT customer_id) AS dim_customer,
           count(DISTINCT customer_id) FILTER (NOT is_cancelled) AS rfm_scores
    FROM {clean_invoice_lines}
)
UNPIVOT (SELECT *, "read" - clean AS rejected, clean + synthetic AS augmented, augmented AS fact_sales FROM counts)
ON COLUMNS(*) INTO NAME stage VALUE n_rows
