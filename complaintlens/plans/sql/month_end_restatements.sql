closings AS (
  SELECT DISTINCT month, month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS closing FROM typed WHERE month IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER () AS place FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at DESC NULLS LAST, complaint_id DESC NULLS LAST, date_text DESC NULLS LAST,
    mode DESC NULLS LAST, product DESC NULLS LAST, feature DESC NULLS LAST, response_time_text DESC NULLS LAST, rating_text DESC NULLS LAST) AS version
  FROM placed
),
at_closing AS (
  SELECT c.month AS closed_month, r.*
  FROM closings c JOIN ranked r ON r.received_at < c.closing AT TIME ZONE 'UTC'
  WHERE EXISTS (SELECT 1 FROM typed t WHERE t.source_file IS NOT DISTINCT FROM r.source_file AND t.line_no IS NOT DISTINCT FROM r.line_no AND t.month = c.month)
  QUALIFY version = min(version) OVER (PARTITION BY c.month, r.source_file, r.line_no)
),
closed AS (SELECT product, month, count(*) AS n FROM at_closing WHERE month = closed_month AND product IS NOT NULL GROUP BY ALL),
final AS (SELECT product, month, count(*) AS n FROM ranked WHERE version = 1 AND month IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
both_counts AS (
  SELECT product, month, coalesce(c.n, 0) AS closed_actual, coalesce(f.n, 0) AS final_actual
  FROM closed c FULL JOIN final f USING (product, month)
),
judged AS (SELECT b.*, CAST(trunc(u.active_customers * 10 / 100) AS BIGINT) AS expected FROM both_counts b LEFT JOIN customers u USING (product, month))
SELECT product, month, closed_actual, final_actual, expected,
  coalesce(expected > 0 AND (closed_actual > expected) <> (final_actual > expected), false) AS verdict_changed
FROM judged WHERE closed_actual <> final_actual
