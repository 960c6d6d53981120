SELECT source_file, line_no, product, month, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_after_month
FROM typed
WHERE month IS NOT NULL
  AND floor((epoch_us(received_at) - epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) >= 30
