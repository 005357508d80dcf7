SELECT row_id,
       CASE WHEN invoiceno IS NULL THEN 'missing_invoice'
            WHEN stockcode IS NULL THEN 'missing_stock_code'
            WHEN invoice_date IS NULL THEN 'bad_date'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
            WHEN NOT regexp_matches(stockcode, '^[A-Z0-9]{3}') THEN 'bad_stock_code' END AS reason,
       raw.* EXCLUDE (row_id)
FROM raw_invoice_lines raw JOIN {coerce_types} typed USING (row_id)
WHERE reason IS NOT NULL
