SELECT month, avg_basket_prev_month FROM {dashboard_refresh}
