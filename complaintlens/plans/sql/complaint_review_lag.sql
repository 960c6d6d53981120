reports AS (
  SELECT lower(trim(r.product_text)) AS product_key, q.requested_at, min(q.request_id) AS least, max(q.request_id) AS most
  FROM replay r JOIN report_requests q USING (request_id)
  WHERE r.status = 'served' AND r.option IN (2, 3) AND r.product_text IS NOT NULL
  GROUP BY ALL
),
complaints AS (SELECT source_file, line_no, received_at, product, lower(product) AS product_key FROM typed WHERE product IS NOT NULL)
SELECT c.source_file, c.line_no, c.received_at, c.product, b.most AS last_request_id, a.least AS next_request_id,
  CAST(floor((epoch_us(a.requested_at) - epoch_us(c.received_at)) / 1000000) AS BIGINT) AS waiting_seconds
FROM complaints c
ASOF LEFT JOIN reports b ON c.product_key = b.product_key AND c.received_at >= b.requested_at
ASOF LEFT JOIN reports a ON c.product_key = a.product_key AND c.received_at < a.requested_at
