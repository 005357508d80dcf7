SELECT description, n_lines, rule_id,
       coalesce(category, if(description IS NULL, 'Uncategorized', 'Other')) AS category
FROM (SELECT description, count(*) AS n_lines FROM raw_invoice_lines GROUP BY ALL)
LEFT JOIN (FROM category_rules WHERE keyword <> '' AND category IS NOT NULL)
       ON contains(upper(description), upper(keyword))
QUALIFY row_number() OVER (PARTITION BY description ORDER BY priority NULLS LAST, rule_id) = 1
