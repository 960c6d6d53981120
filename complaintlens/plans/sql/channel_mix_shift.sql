cm AS (
  SELECT product, month, mode, count(*) AS complaints FROM typed
  WHERE product IS NOT NULL AND mode IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
cs AS (
  SELECT *, complaints / sum(complaints) OVER (PARTITION BY product, month) AS share FROM cm
),
ct AS (SELECT DISTINCT product, month FROM cm)
SELECT c.product, c.month, c.mode, c.complaints, c.share,
  CASE WHEN t.product IS NOT NULL THEN coalesce(p.share, 0.0) END AS prev_share,
  (c.share - CASE WHEN t.product IS NOT NULL THEN coalesce(p.share, 0.0) END) * 100 AS share_change
FROM cs c
LEFT JOIN ct t ON t.product = c.product AND t.month = c.month - INTERVAL 1 MONTH
LEFT JOIN cs p ON p.product = c.product AND p.mode = c.mode AND p.month = c.month - INTERVAL 1 MONTH
