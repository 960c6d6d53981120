rows_ AS (SELECT lower(product) AS product_key, mode, rating FROM typed WHERE product IS NOT NULL AND mode IS NOT NULL)
SELECT 'product_mode' AS level, product_key, mode, count(*) AS complaints, avg(rating) AS avg_rating
FROM rows_ GROUP BY product_key, mode
UNION ALL
SELECT 'product', product_key, NULL, count(*), avg(rating) FROM rows_ GROUP BY product_key
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(rating) FROM rows_
