rn AS (
  SELECT product_key, month, count(*) AS n, avg(rating) AS mean FROM fc GROUP BY ALL
),
pairs AS (
  SELECT a.product_key, a.month, a.n, a.mean, b.n AS prev_n, b.mean AS prev_mean
  FROM rn a JOIN rn b ON b.product_key = a.product_key AND b.month = a.month - INTERVAL 1 MONTH
),
named AS (
  SELECT DISTINCT p.*, f.feature FROM pairs p
  JOIN fa f ON f.product_key = p.product_key AND f.month IN (p.month, p.month - INTERVAL 1 MONTH)
)
SELECT k.product_key, k.month, k.feature,
  coalesce(c.complaints, 0) AS complaints, coalesce(e.complaints, 0) AS prev_complaints,
  c.avg_rating, e.avg_rating AS prev_avg_rating, k.mean - k.prev_mean AS rating_change,
  coalesce(c.complaints / k.n * (c.avg_rating - k.prev_mean), 0)
    - coalesce(e.complaints / k.prev_n * (e.avg_rating - k.prev_mean), 0) AS contribution
FROM named k
LEFT JOIN fa c ON c.product_key = k.product_key AND c.feature = k.feature AND c.month = k.month
LEFT JOIN fa e ON e.product_key = k.product_key AND e.feature = k.feature AND e.month = k.month - INTERVAL 1 MONTH
