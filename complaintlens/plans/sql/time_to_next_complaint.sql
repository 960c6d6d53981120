latest AS (
  SELECT * FROM complaint_records
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at DESC NULLS LAST, complaint_id DESC NULLS LAST,
    date_text DESC NULLS LAST, mode DESC NULLS LAST, product DESC NULLS LAST, feature DESC NULLS LAST, response_time DESC NULLS LAST, rating DESC NULLS LAST) = 1
),
complaints AS (
  SELECT complaint_id, lower(product) AS product_key, lower(trim(mode, E' \t\n\r')) AS channel, received_at FROM latest
  WHERE trim(complaint_id) <> '' AND trim(product) <> '' AND trim(mode) <> ''
  QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY received_at, source_file, line_no) = 1
),
links AS (SELECT DISTINCT complaint_id, customer_id FROM complaint_customers WHERE customer_id IS NOT NULL),
chains AS (
  SELECT channel, received_at, lead(received_at) OVER (PARTITION BY customer_id, product_key ORDER BY received_at, complaint_id) AS next_at
  FROM complaints JOIN links USING (complaint_id)
),
lengths AS (
  SELECT channel, next_at IS NOT NULL AS closed,
    CAST((epoch_us(coalesce(next_at, (SELECT max(received_at) FROM complaint_records))) - epoch_us(received_at)) // 86400000000 AS INTEGER) AS day
  FROM chains
),
days AS (SELECT channel, day, count(*) AS n, count(CASE WHEN closed THEN 1 END) AS returned FROM lengths GROUP BY ALL),
risks AS (SELECT channel, day, returned, CAST(sum(n) OVER (PARTITION BY channel ORDER BY day DESC) AS BIGINT) AS at_risk FROM days)
SELECT channel, day, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (PARTITION BY channel ORDER BY day) AS returned_share
FROM risks WHERE returned > 0
