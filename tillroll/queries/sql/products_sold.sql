SELECT month, products_sold FROM {dashboard_refresh}
