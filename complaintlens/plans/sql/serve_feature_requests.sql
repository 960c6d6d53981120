SELECT a.request_id, f.product_key, f.month, f.feature, f.avg_rating, f.avg_cost, f.rating_per_cost,
  f.rating_shortfall_pct, f.cost_excess_pct, f.is_best
FROM served_args a JOIN feat f ON f.product_key = a.product_arg AND f.month = a.month_arg
WHERE a.option = 2
