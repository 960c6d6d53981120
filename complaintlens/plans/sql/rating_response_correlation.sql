SELECT product_key, count(*) AS complaints,
  CASE WHEN count(*) >= 2 AND stddev_pop(response_time) > 0 AND stddev_pop(rating) > 0
       THEN corr(response_time, rating) END AS correlation
FROM fc GROUP BY product_key
