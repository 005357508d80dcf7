SELECT cancelled.sale_id, bought.sale_id AS purchase_sale_id,
       (cancelled.date_id - bought.date_id)::INT AS days_to_cancel,
       abs(cancelled.quantity::BIGINT) > bought.quantity AS exceeds_purchase
FROM (FROM fact_sales WHERE is_cancelled) cancelled
LEFT JOIN (FROM {valid_sales} WHERE quantity > 0) bought ON bought.customer_id = cancelled.customer_id
     AND bought.product_id = cancelled.product_id AND bought.date_id <= cancelled.date_id
QUALIFY row_number() OVER (PARTITION BY cancelled.sale_id ORDER BY bought.date_id DESC, bought.sale_id DESC) = 1
