reports AS (
  SELECT q.session_id, q.requested_at, CASE WHEN r.option IN (2, 3) THEN lower(trim(q.product_text)) END AS product_key
  FROM replay r JOIN report_requests q USING (request_id) WHERE r.status = 'served'
),
sessions AS (
  SELECT session_id, min(requested_at) AS first_report_at, max(requested_at) AS last_report_at, list(product_key) AS products
  FROM reports GROUP BY session_id
)
SELECT s.session_id, first_report_at, last_report_at, count(t.received_at) AS arrived,
  count(CASE WHEN list_contains(products, lower(t.product)) THEN 1 END) AS arrived_on_request
FROM sessions s
LEFT JOIN (SELECT * FROM typed WHERE product IS NOT NULL AND month IS NOT NULL) t ON t.received_at > first_report_at AND t.received_at <= last_report_at
GROUP BY ALL
