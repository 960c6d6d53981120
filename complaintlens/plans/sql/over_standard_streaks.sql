SELECT product, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM (
  SELECT product, month,
    year(month) * 12 + month(month) - row_number() OVER (PARTITION BY product ORDER BY month) AS run
  FROM report WHERE status = 'ok' AND stability_ratio < 0
) GROUP BY product, run
