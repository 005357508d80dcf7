SELECT * REPLACE (
    CASE WHEN regexp_full_match(customer_id, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN nullif(try_cast(trunc(try_cast(customer_id AS DECIMAL(38, 18))) AS BIGINT), 0)::VARCHAR
    END AS customer_id)
FROM {normalize_columns}
