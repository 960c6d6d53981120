SELECT product, month, mode, count(*) AS complaints, avg(rating) AS avg_rating,
  CAST(row_number() OVER (PARTITION BY product, month ORDER BY avg(rating) DESC, mode) AS INTEGER) AS rank
FROM typed WHERE product IS NOT NULL AND mode IS NOT NULL AND rating IS NOT NULL AND month IS NOT NULL
GROUP BY product, month, mode
