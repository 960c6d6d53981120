per_month AS (
  SELECT product_key, month, max(CASE WHEN is_best THEN feature END) AS best_feature,
    count(CASE WHEN rating_shortfall_pct > 0 OR cost_excess_pct > 0 THEN 1 END) AS hot_spots
  FROM feat GROUP BY product_key, month
),
top_mode AS (SELECT product, arg_min(mode, priority) AS top_mode FROM modes GROUP BY product)
SELECT r.product, r.month, r.actual, r.stability_ratio, r.status, p.best_feature,
  coalesce(p.hot_spots, 0) AS hot_spots, t.top_mode
FROM report r
LEFT JOIN per_month p ON p.product_key = lower(r.product) AND p.month = r.month
LEFT JOIN top_mode t ON t.product = r.product
