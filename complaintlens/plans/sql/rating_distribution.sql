SELECT lower(product) AS product_key, rating, count(*) AS complaints,
  count(*) / sum(count(*)) OVER (PARTITION BY lower(product)) AS share
FROM typed WHERE product IS NOT NULL AND rating IS NOT NULL
GROUP BY lower(product), rating
