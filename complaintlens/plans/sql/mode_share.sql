SELECT product, mode, count(*) AS complaints,
  count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM typed WHERE product IS NOT NULL AND mode IS NOT NULL
GROUP BY product, mode
