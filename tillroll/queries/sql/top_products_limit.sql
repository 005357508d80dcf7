SELECT * FROM {product_ranking} ORDER BY revenue_rank, stock_code LIMIT 50
