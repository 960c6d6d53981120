channels AS (
  SELECT lower(product) AS product_key, feature, lower(trim(mode)) AS channel, count(*) AS complaints, avg(response_time) AS avg_response_time, avg(rating) AS avg_rating
  FROM typed
  WHERE product IS NOT NULL AND feature IS NOT NULL AND mode IS NOT NULL AND response_time IS NOT NULL AND rating IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT a.product_key, a.feature, a.channel, a.complaints, a.avg_response_time, b.channel AS faster_channel,
  b.avg_response_time AS faster_response_time, a.complaints * (a.avg_response_time - b.avg_response_time) AS time_saved
FROM channels a JOIN channels b ON a.product_key = b.product_key AND a.feature = b.feature AND b.avg_response_time < a.avg_response_time AND b.avg_rating >= a.avg_rating
QUALIFY row_number() OVER (PARTITION BY a.product_key, a.feature, a.channel ORDER BY b.avg_response_time, b.avg_rating DESC, b.channel) = 1
