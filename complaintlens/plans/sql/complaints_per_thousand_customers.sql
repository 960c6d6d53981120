SELECT product, month, actual, active_customers,
  CAST(actual AS DOUBLE) * 1000 / active_customers AS per_thousand
FROM baseline WHERE active_customers > 0
