watched AS (
  SELECT t.product, t.month, CAST((c.active_customers * 10) // 100 AS BIGINT) AS expected, t.received_at,
    row_number() OVER (PARTITION BY t.product, t.month ORDER BY t.received_at) AS k,
    count(*) OVER (PARTITION BY t.product, t.month) AS final_actual
  FROM typed t JOIN customers c ON c.product = t.product AND c.month = t.month
  WHERE t.product IS NOT NULL AND t.month IS NOT NULL
)
SELECT product, month, expected, received_at AS breach_at, final_actual
FROM watched WHERE k = expected + 1
