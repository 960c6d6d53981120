SELECT product, month,
  count(CASE WHEN received_at < CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMPTZ) THEN 1 END) AS on_time,
  count(CASE WHEN received_at >= CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMPTZ) THEN 1 END) AS late
FROM typed WHERE product IS NOT NULL AND month IS NOT NULL
GROUP BY product, month
