SELECT product, month, actual, active_customers,
  CAST((actual * 100 + active_customers - 1) // active_customers AS BIGINT) AS min_rate_pct
FROM baseline WHERE active_customers > 0
