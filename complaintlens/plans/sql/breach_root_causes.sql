cells AS (
  SELECT product, month, coalesce(feature, '') AS feature, coalesce(lower(trim(mode, E' \t\n\r')), '') AS channel
  FROM typed WHERE product IS NOT NULL AND month IS NOT NULL
),
breaches AS (
  SELECT product, month FROM report r WHERE status = 'ok' AND stability_ratio < 0
    AND 3 = (SELECT count(DISTINCT c.month) FROM cells c WHERE c.product = r.product AND c.month >= r.month - INTERVAL 3 MONTH AND c.month < r.month)
),
parts AS (
  SELECT b.product, b.month, c.feature, c.channel, count(CASE WHEN c.month = b.month THEN 1 END) AS complaints,
    count(CASE WHEN c.month < b.month THEN 1 END) AS before, 3 * complaints - before AS rise, grouping(c.feature, c.channel) AS limits
  FROM breaches b JOIN cells c ON c.product = b.product AND c.month BETWEEN b.month - INTERVAL 3 MONTH AND b.month
  GROUP BY GROUPING SETS ((b.product, b.month), (b.product, b.month, c.feature), (b.product, b.month, c.channel), (b.product, b.month, c.feature, c.channel))
)
SELECT p.product, p.month, p.feature, p.channel, p.complaints, p.before / 3 AS usual, p.rise / 3 AS rise, w.rise / 3 AS product_rise
FROM parts p JOIN parts w ON w.product = p.product AND w.month = p.month AND w.limits = 3 AND w.rise > 0
WHERE 2 * p.rise >= w.rise
QUALIFY row_number() OVER (PARTITION BY p.product, p.month ORDER BY p.complaints, p.rise DESC, p.feature NULLS FIRST, p.channel NULLS FIRST) = 1
