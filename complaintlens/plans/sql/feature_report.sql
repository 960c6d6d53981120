SELECT product_key, month, feature, avg_rating, avg_cost, rating_per_cost,
       rating_shortfall_pct, cost_excess_pct, is_best
FROM feat
