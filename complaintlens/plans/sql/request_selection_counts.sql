fcount AS (SELECT product_key, month, count(*) AS n FROM fc GROUP BY product_key, month),
mcount AS (
  SELECT lower(product) AS product_key, count(*) AS n FROM typed
  WHERE product IS NOT NULL AND mode IS NOT NULL AND rating IS NOT NULL GROUP BY lower(product)
)
SELECT a.request_id, a.option,
  CAST(CASE WHEN a.month_arg IS NULL THEN 0 ELSE coalesce(f.n, 0) END AS BIGINT) AS matching,
  CASE WHEN a.month_arg IS NULL THEN 'invalid_month' WHEN coalesce(f.n, 0) > 0 THEN 'results' ELSE 'no_match' END AS outcome
FROM served_args a LEFT JOIN fcount f ON f.product_key = a.product_arg AND f.month = a.month_arg
WHERE a.option = 2
UNION ALL
SELECT a.request_id, a.option, CAST(coalesce(m.n, 0) AS BIGINT),
  CASE WHEN coalesce(m.n, 0) > 0 THEN 'results' ELSE 'no_match' END
FROM served_args a LEFT JOIN mcount m ON m.product_key = a.product_arg
WHERE a.option = 3
