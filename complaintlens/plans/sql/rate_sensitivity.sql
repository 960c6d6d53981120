graded AS (
  SELECT rate_pct, product, actual, CAST((active_customers * rate_pct) // 100 AS BIGINT) AS expected
  FROM baseline, (VALUES (5), (10), (15), (20)) AS rates(rate_pct)
)
SELECT CAST(rate_pct AS INTEGER) AS rate_pct, product,
  count(CASE WHEN expected IS NOT NULL AND expected <> 0 THEN 1 END) AS months_ok,
  count(CASE WHEN expected IS NOT NULL AND expected <> 0 AND CAST(expected - actual AS DOUBLE) / expected < 0 THEN 1 END) AS months_over,
  count(CASE WHEN expected = 0 THEN 1 END) AS months_zero_expected
FROM graded GROUP BY rate_pct, product
