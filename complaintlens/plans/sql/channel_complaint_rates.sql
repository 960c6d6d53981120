channel_parts AS (
  SELECT product, mode, string_split(month_text, '/') AS parts,
    CASE WHEN regexp_full_match(trim(string_split(month_text, '/')[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(month_text, '/')[1]) AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(trim(string_split(month_text, '/')[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(month_text, '/')[2]) AS INTEGER) END AS y,
    length(regexp_extract(trim(string_split(month_text, '/')[2]), '^[+-]?([0-9]+)$', 1)) AS y_len,
    CASE WHEN regexp_full_match(trim(active_customers), '[+-]?[0-9]+') THEN TRY_CAST(trim(active_customers) AS BIGINT) END AS n
  FROM channel_customer_counts
),
channel_users AS (
  SELECT product, make_date(CASE WHEN y_len <= 2 THEN y + CASE WHEN y < 70 THEN 2000 ELSE 1900 END ELSE y END, m, 1) AS month, mode, max(n) AS active_customers
  FROM channel_parts
  WHERE trim(product) <> '' AND trim(mode) <> '' AND n IS NOT NULL AND m BETWEEN 1 AND 12 AND y >= 0 AND (y_len <= 2 OR y_len = 4 AND y >= 1)
  GROUP BY ALL
)
SELECT u.product, u.month, u.mode, count(t.product) AS actual, u.active_customers, count(t.product) * 1000.0::DOUBLE / u.active_customers AS per_thousand
FROM channel_users u LEFT JOIN typed t ON t.product = u.product AND t.month = u.month AND t.mode = u.mode
WHERE u.active_customers > 0
GROUP BY u.product, u.month, u.mode, u.active_customers
