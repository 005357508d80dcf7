SELECT date_id, sum(revenue_mtd) AS revenue_mtd FROM {revenue_to_date} GROUP BY ALL
