SELECT *, quantity * unit_price::DECIMAL(24, 4) AS amount FROM fact_sales WHERE NOT is_cancelled
