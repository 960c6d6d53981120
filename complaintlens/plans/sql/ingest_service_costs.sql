SELECT product_key, feature, unit_cost FROM costs
