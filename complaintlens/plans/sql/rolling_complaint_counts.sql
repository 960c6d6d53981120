SELECT r.product, r.month, r.actual, CAST(sum(p.actual) AS BIGINT) AS rolling_3m
FROM report r JOIN report p ON p.product = r.product
  AND p.month BETWEEN r.month - INTERVAL 2 MONTH AND r.month
GROUP BY r.product, r.month, r.actual
