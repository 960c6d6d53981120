SELECT r.product, r.month, r.actual, p.actual AS prev_year_actual,
  CASE WHEN p.actual <> 0 THEN CAST(r.actual - p.actual AS DOUBLE) / p.actual * 100 END AS change_pct
FROM report r LEFT JOIN report p ON p.product = r.product AND p.month = r.month - INTERVAL 12 MONTH
