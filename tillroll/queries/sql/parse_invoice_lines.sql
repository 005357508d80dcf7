SELECT typed.* REPLACE (ids.customer_id AS customer_id)
FROM {coerce_types} typed JOIN {normalize_customer_id} ids USING (row_id)
