SELECT customer_code, first_order_date FROM {build_dim_customer}
