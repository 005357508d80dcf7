SELECT dim_customer.* REPLACE (coalesce(rfm_segment, segment) AS segment)
FROM dim_customer LEFT JOIN {rfm_scores} USING (customer_code)
