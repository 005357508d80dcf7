SELECT month, trend_color, trend_icon FROM {dashboard_refresh}
