SELECT * FROM {product_ranking} WHERE revenue_rank <= 10
