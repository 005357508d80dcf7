SELECT month, avg_basket FROM {dashboard_refresh}
