SELECT month, revenue_prev_year FROM {dashboard_refresh}
