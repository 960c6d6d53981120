rates AS (SELECT DISTINCT rate_pct FROM served_args WHERE option = 1),
graded AS (
  SELECT r.rate_pct, b.actual, CAST((b.active_customers * r.rate_pct) // 100 AS BIGINT) AS expected
  FROM baseline b, rates r
),
summary AS (
  SELECT rate_pct, count(*) AS product_months,
    count(CASE WHEN expected <> 0 AND CAST(expected - actual AS DOUBLE) / expected < 0 THEN 1 END) AS over_standard,
    count(CASE WHEN expected IS NULL THEN 1 END) AS no_baseline,
    count(CASE WHEN expected = 0 THEN 1 END) AS zero_expected
  FROM graded GROUP BY rate_pct
)
SELECT a.request_id, a.rate_pct, s.product_months, s.over_standard, s.no_baseline, s.zero_expected
FROM served_args a JOIN summary s ON s.rate_pct = a.rate_pct
WHERE a.option = 1
