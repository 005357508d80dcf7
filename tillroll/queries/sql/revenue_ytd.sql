SELECT month, revenue_ytd FROM {dashboard_refresh}
