SELECT month, growth_yoy FROM {dashboard_refresh}
