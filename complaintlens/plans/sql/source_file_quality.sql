per_file AS (
  SELECT source_file, count(*) AS row_count, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(CASE WHEN month IS NULL OR product IS NULL THEN 1 END) AS stability_rejects,
    count(CASE WHEN month IS NULL OR product IS NULL OR feature IS NULL OR response_time IS NULL
                    OR rating IS NULL THEN 1 END) AS feature_rejects,
    count(CASE WHEN product IS NULL OR mode IS NULL OR rating IS NULL THEN 1 END) AS mode_rejects
  FROM typed GROUP BY source_file
),
dist AS (
  SELECT source_file, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM complaint_records) GROUP BY source_file
)
SELECT p.source_file, row_count, distinct_rows, first_received_at, last_received_at,
  stability_rejects, feature_rejects, mode_rejects
FROM per_file p JOIN dist d ON p.source_file = d.source_file
