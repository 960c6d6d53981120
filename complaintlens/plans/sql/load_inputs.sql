SELECT 'complaint_records' AS table_name, (SELECT count(*) FROM complaint_records) AS rows_read,
  (SELECT count(*) FROM complaint_records) AS rows_stored, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'active_customer_counts', (SELECT count(*) FROM active_customer_counts), (SELECT count(*) FROM customers),
  (SELECT count(*) FROM customer_rows WHERE NOT (coalesce(trim(product) <> '', false) AND month IS NOT NULL AND ac IS NOT NULL))
UNION ALL
SELECT 'service_cost_rates', (SELECT count(*) FROM service_cost_rates), (SELECT count(*) FROM costs),
  (SELECT count(*) FROM cost_rows WHERE NOT (coalesce(trim(product) <> '', false) AND coalesce(trim(feature) <> '', false) AND unit_cost IS NOT NULL))
