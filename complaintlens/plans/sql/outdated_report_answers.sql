asked AS (
  SELECT a.request_id, a.product_arg AS product_key, a.month_arg AS month, r.requested_at
  FROM served_args a JOIN report_requests r USING (request_id)
  WHERE a.option = 2
),
seen AS (
  SELECT a.request_id, f.feature, avg(f.rating) AS avg_rating, count(*) AS complaints,
    avg(f.response_time) * coalesce(max(c.unit_cost), 10) AS avg_cost
  FROM asked a
  JOIN fc f ON f.product_key = a.product_key AND f.month = a.month AND f.received_at <= a.requested_at
  LEFT JOIN costs c ON c.product_key = f.product_key AND c.feature = f.feature
  GROUP BY a.request_id, f.feature
),
scored AS (
  SELECT *, CASE WHEN avg_cost <> 0 THEN avg_rating / avg_cost WHEN avg_rating > 0 THEN CAST('inf' AS DOUBLE) END AS score
  FROM seen
),
answer_then AS (
  SELECT request_id, sum(complaints) AS complaints, first(feature ORDER BY score DESC, feature) FILTER (score > 0) AS best
  FROM scored GROUP BY request_id
),
answer_now AS (
  SELECT product_key, month, sum(complaints) AS complaints, max(feature) FILTER (is_best) AS best
  FROM feat GROUP BY product_key, month
)
SELECT a.request_id, a.product_key, a.month, CAST(coalesce(t.complaints, 0) AS BIGINT) AS complaints_then,
  CAST(n.complaints AS BIGINT) AS complaints_now, t.best AS best_then, n.best AS best_now,
  t.best IS DISTINCT FROM n.best AS outdated
FROM asked a JOIN answer_now n USING (product_key, month) LEFT JOIN answer_then t USING (request_id)
