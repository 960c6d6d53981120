SELECT product, month, CASE WHEN status = 'no_baseline' THEN 'no_baseline' ELSE 'no_complaints' END AS gap,
  actual, expected
FROM report WHERE status = 'no_baseline' OR actual = 0
