SELECT row_id, invoice_no, stock_code, description,
       CASE WHEN regexp_full_match(quantity, number)
            THEN try_cast(trunc(try_cast(quantity AS DECIMAL(38, 18))) AS INTEGER) END AS quantity,
       CASE WHEN regexp_matches(invoice_date, '[0-9]{4}') THEN try_strptime(trim(invoice_date), [
           '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'
       ]) END AS invoice_date,
       CASE WHEN regexp_full_match(unit_price, number) THEN try_cast(unit_price AS DECIMAL(18, 4)) END AS unit_price,
       customer_id, country
FROM (SELECT *, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number FROM {normalize_columns})
