SELECT column_name, sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(regexp_full_match(value, ' *'), n, 0))::BIGINT AS n_blank,
       sum(if(regexp_matches(value, '[^ ]') AND (value LIKE ' %' OR value LIKE '% '), n, 0))::BIGINT AS n_padded,
       count(value) AS n_distinct, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM (
    SELECT column_name, value, count(*) AS n
    FROM raw_invoice_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id))) GROUP BY ALL
)
GROUP BY column_name
