SELECT product, CAST(year(month) AS INTEGER) AS year,
  CAST(sum(actual) AS BIGINT) AS actual,
  CAST(coalesce(sum(expected), 0) AS BIGINT) AS expected,
  CAST(coalesce(sum(CASE WHEN expected IS NOT NULL THEN actual END), 0) AS BIGINT) AS covered_actual,
  CASE WHEN coalesce(sum(expected), 0) <> 0
       THEN CAST(sum(expected) - coalesce(sum(CASE WHEN expected IS NOT NULL THEN actual END), 0) AS DOUBLE) / sum(expected) END AS ratio,
  count(CASE WHEN status = 'ok' AND stability_ratio < 0 THEN 1 END) AS months_over
FROM report GROUP BY product, year(month)
