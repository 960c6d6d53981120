SELECT complaint_id, date_text, mode, product, feature, response_time, rating, source_file, line_no, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at DESC,
    complaint_id DESC NULLS LAST, date_text DESC NULLS LAST, mode DESC NULLS LAST, product DESC NULLS LAST,
    feature DESC NULLS LAST, response_time DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM complaint_records
) WHERE rn = 1
