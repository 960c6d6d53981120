SELECT product, month, actual, mean_actual, sd_actual, (actual - mean_actual) / sd_actual AS z
FROM (
  SELECT product, month, actual,
    avg(actual) OVER (PARTITION BY product) AS mean_actual,
    stddev_pop(actual) OVER (PARTITION BY product) AS sd_actual
  FROM report
) WHERE sd_actual > 0 AND abs(actual - mean_actual) > 3 * sd_actual
