SELECT CAST(received_at AS DATE) AS day, count(*) AS row_count, count(DISTINCT source_file) AS files,
  count(CASE WHEN month IS NULL OR product IS NULL THEN 1 END) AS stability_rejects
FROM typed GROUP BY 1
