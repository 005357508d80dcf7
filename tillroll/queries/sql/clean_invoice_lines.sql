SELECT lines.*, invoice_no LIKE 'C%' AS is_cancelled, category
FROM {drop_missing_keys} lines JOIN {categorize_products} categories USING (row_id)
WHERE unit_price > 0 AND regexp_matches(stock_code, '^[A-Z0-9]{3}')
