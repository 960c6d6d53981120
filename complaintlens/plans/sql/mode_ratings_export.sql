SELECT concat_ws('_', product, mode) AS product_mode, avg_rating FROM mr
