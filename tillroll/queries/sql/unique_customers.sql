SELECT month, unique_customers FROM {dashboard_refresh}
