SELECT complaint_id, month, mode, product, feature, response_time, rating, source_file, line_no, received_at
FROM typed
