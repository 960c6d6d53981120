SELECT r.product, r.month, r.actual, p.actual AS prev_actual, r.actual - p.actual AS delta,
  CASE WHEN r.actual - p.actual > 0 THEN 'increasing' WHEN r.actual - p.actual < 0 THEN 'decreasing'
       WHEN r.actual - p.actual = 0 THEN 'flat' END AS trend
FROM report r LEFT JOIN report p ON p.product = r.product AND p.month = r.month - INTERVAL 1 MONTH
