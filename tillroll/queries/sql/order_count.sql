SELECT month, order_count FROM {dashboard_refresh}
