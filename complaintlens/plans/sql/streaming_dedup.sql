SELECT DISTINCT complaint_id, date_text, mode, product, feature, response_time, rating, source_file, line_no, received_at
FROM complaint_records
