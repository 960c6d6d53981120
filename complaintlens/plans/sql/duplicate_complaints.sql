SELECT complaint_id, date_text, mode, product, feature, response_time, rating, source_file, line_no, received_at,
  count(*) AS copies
FROM complaint_records
GROUP BY ALL HAVING count(*) > 1
