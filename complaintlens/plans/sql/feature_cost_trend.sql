SELECT f.product_key, f.month, f.feature, f.avg_cost, p.avg_cost AS prev_avg_cost,
  CASE WHEN p.avg_cost <> 0 THEN (f.avg_cost - p.avg_cost) / p.avg_cost * 100 END AS change_pct
FROM feat f LEFT JOIN feat p
  ON p.product_key = f.product_key AND p.feature = f.feature AND p.month = f.month - INTERVAL 1 MONTH
