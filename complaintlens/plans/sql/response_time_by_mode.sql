SELECT lower(product) AS product_key, mode, count(*) AS complaints,
  avg(response_time) AS avg_response_time, max(response_time) AS max_response_time
FROM typed WHERE product IS NOT NULL AND mode IS NOT NULL AND response_time IS NOT NULL
GROUP BY lower(product), mode
