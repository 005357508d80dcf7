SELECT month, revenue_per_customer FROM {dashboard_refresh}
