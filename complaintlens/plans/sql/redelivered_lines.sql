d AS (
  SELECT complaint_id, date_text, mode, product, feature, response_time, rating, source_file, line_no,
    received_at, count(*) AS n
  FROM complaint_records GROUP BY ALL
)
SELECT source_file, line_no, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  list_filter([
    CASE WHEN count(DISTINCT complaint_id) + max(CASE WHEN complaint_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'complaint_id' END,
    CASE WHEN count(DISTINCT date_text) + max(CASE WHEN date_text IS NULL THEN 1 ELSE 0 END) > 1 THEN 'date_text' END,
    CASE WHEN count(DISTINCT mode) + max(CASE WHEN mode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'mode' END,
    CASE WHEN count(DISTINCT product) + max(CASE WHEN product IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product' END,
    CASE WHEN count(DISTINCT feature) + max(CASE WHEN feature IS NULL THEN 1 ELSE 0 END) > 1 THEN 'feature' END,
    CASE WHEN count(DISTINCT response_time) + max(CASE WHEN response_time IS NULL THEN 1 ELSE 0 END) > 1 THEN 'response_time' END,
    CASE WHEN count(DISTINCT rating) + max(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) > 1 THEN 'rating' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM d GROUP BY source_file, line_no HAVING count(*) > 1
