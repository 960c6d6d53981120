cust AS (
  SELECT 'active_customers' AS lookup, product, strftime(month, '%Y-%m') AS item, CAST(ac AS BIGINT) AS value
  FROM customer_rows WHERE trim(product) <> '' AND month IS NOT NULL AND ac IS NOT NULL
),
cost AS (
  SELECT 'service_costs' AS lookup, product_key AS product, feature AS item, CAST(unit_cost AS BIGINT) AS value
  FROM cost_rows WHERE trim(product) <> '' AND trim(feature) <> '' AND unit_cost IS NOT NULL
)
SELECT lookup, product, item, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
  min(value) AS min_value, max(value) AS max_value
FROM (SELECT * FROM cust UNION ALL SELECT * FROM cost)
GROUP BY lookup, product, item HAVING count(DISTINCT value) > 1
