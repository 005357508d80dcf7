SELECT month, revenue FROM {dashboard_refresh}
