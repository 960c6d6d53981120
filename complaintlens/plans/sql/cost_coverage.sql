counted AS (SELECT product_key, feature, count(*) AS complaints FROM fc GROUP BY product_key, feature)
SELECT coalesce(n.product_key, c.product_key) AS product_key, coalesce(n.feature, c.feature) AS feature,
  coalesce(n.complaints, 0) AS complaints, c.unit_cost,
  CASE WHEN n.complaints IS NOT NULL AND c.unit_cost IS NOT NULL THEN 'matched'
       WHEN n.complaints IS NOT NULL THEN 'default_cost' ELSE 'unused_cost' END AS status
FROM counted n FULL JOIN costs c ON n.product_key = c.product_key AND n.feature = c.feature
