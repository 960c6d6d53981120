SELECT product_key, feature, count(*) AS months,
  count(CASE WHEN rating_shortfall_pct > 0 THEN 1 END) AS months_low_rating,
  count(CASE WHEN cost_excess_pct > 0 THEN 1 END) AS months_high_cost,
  count(CASE WHEN is_best THEN 1 END) AS months_best
FROM feat GROUP BY product_key, feature
