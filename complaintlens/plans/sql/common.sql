-- Shared definitions, in DuckDB SQL over the raw input tables.
-- A field is present when not NULL and not empty after trimming spaces; a
-- whole number is a present field that, trimmed, is a sign and digits within
-- 32 bits; two-digit years 00-69 are 2000-2069 and 70-99 are 1970-1999.
complaint_tokens AS (
  SELECT r.*, string_split(date_text, '/') AS parts
  FROM complaint_records r
),
complaint_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(parts[1]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(parts[1]) AS INTEGER) END AS m_num,
    CASE WHEN regexp_full_match(trim(parts[3]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(parts[3]) AS INTEGER) END AS y_num,
    length(regexp_extract(trim(parts[3]), '^[+-]?([0-9]+)$', 1)) AS y_len
  FROM complaint_tokens
),
typed AS (
  SELECT
    CASE WHEN trim(complaint_id) <> '' THEN complaint_id END AS complaint_id,
    CASE WHEN len(parts) >= 3 AND m_num BETWEEN 1 AND 12 AND y_num IS NOT NULL
              AND (y_len <= 2 OR y_len = 4)
              AND (CASE WHEN y_len <= 2 THEN y_num + CASE WHEN y_num < 70 THEN 2000 ELSE 1900 END ELSE y_num END) >= 1
         THEN make_date(CASE WHEN y_len <= 2 THEN y_num + CASE WHEN y_num < 70 THEN 2000 ELSE 1900 END ELSE y_num END, m_num, 1)
    END AS month,
    CASE WHEN trim(mode) <> '' THEN mode END AS mode,
    CASE WHEN trim(product) <> '' THEN product END AS product,
    CASE WHEN trim(feature) <> '' THEN feature END AS feature,
    CASE WHEN regexp_full_match(trim(response_time), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(response_time) AS INTEGER) END AS response_time,
    CASE WHEN regexp_full_match(trim(rating), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(rating) AS INTEGER) END AS rating,
    date_text, source_file, line_no, received_at,
    complaint_parts.response_time AS response_time_text, complaint_parts.rating AS rating_text
  FROM complaint_parts
),
customer_parts AS (
  SELECT product, active_customers AS ac_text, month_text, string_split(month_text, '/') AS parts,
    CASE WHEN regexp_full_match(trim(string_split(month_text, '/')[1]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(string_split(month_text, '/')[1]) AS INTEGER) END AS m_num,
    CASE WHEN regexp_full_match(trim(string_split(month_text, '/')[2]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(string_split(month_text, '/')[2]) AS INTEGER) END AS y_num,
    length(regexp_extract(trim(string_split(month_text, '/')[2]), '^[+-]?([0-9]+)$', 1)) AS y_len,
    CASE WHEN regexp_full_match(trim(active_customers), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(active_customers) AS INTEGER) END AS ac
  FROM active_customer_counts
),
customer_rows AS (
  SELECT product, ac,
    CASE WHEN len(parts) >= 2 AND m_num BETWEEN 1 AND 12 AND y_num IS NOT NULL
              AND (y_len <= 2 OR y_len = 4)
              AND (CASE WHEN y_len <= 2 THEN y_num + CASE WHEN y_num < 70 THEN 2000 ELSE 1900 END ELSE y_num END) >= 1
         THEN make_date(CASE WHEN y_len <= 2 THEN y_num + CASE WHEN y_num < 70 THEN 2000 ELSE 1900 END ELSE y_num END, m_num, 1)
    END AS month
  FROM customer_parts
),
customers AS (
  SELECT product, month, CAST(max(ac) AS BIGINT) AS active_customers
  FROM customer_rows
  WHERE trim(product) <> '' AND month IS NOT NULL AND ac IS NOT NULL
  GROUP BY product, month
),
cost_rows AS (
  SELECT product, feature, lower(product) AS product_key,
    CASE WHEN regexp_full_match(trim(unit_cost), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(unit_cost) AS INTEGER) END AS unit_cost
  FROM service_cost_rates
),
costs AS (
  SELECT product_key, feature, max(unit_cost) AS unit_cost
  FROM cost_rows
  WHERE trim(product) <> '' AND trim(feature) <> '' AND unit_cost IS NOT NULL
  GROUP BY product_key, feature
),
stab_counts AS (
  SELECT product, month, count(*) AS actual
  FROM typed WHERE product IS NOT NULL AND month IS NOT NULL
  GROUP BY product, month
),
baseline AS (
  SELECT coalesce(s.product, c.product) AS product, coalesce(s.month, c.month) AS month,
         CAST(coalesce(s.actual, 0) AS BIGINT) AS actual, c.active_customers
  FROM stab_counts s FULL JOIN customers c ON s.product = c.product AND s.month = c.month
),
report_e AS (
  SELECT *, CAST((active_customers * 10) // 100 AS BIGINT) AS expected FROM baseline
),
report AS (
  SELECT product, month, actual, expected,
    CASE WHEN expected <> 0 THEN CAST(expected - actual AS DOUBLE) / expected END AS stability_ratio,
    CASE WHEN expected <> 0 THEN rtrim(rtrim(format('{:,.2f}', CAST(expected - actual AS DOUBLE) / expected), '0'), '.') END AS ratio_text,
    CASE WHEN expected IS NULL THEN 'no_baseline' WHEN expected = 0 THEN 'zero_expected' ELSE 'ok' END AS status
  FROM report_e
),
fc AS (
  SELECT *, lower(product) AS product_key FROM typed
  WHERE month IS NOT NULL AND product IS NOT NULL AND feature IS NOT NULL
    AND response_time IS NOT NULL AND rating IS NOT NULL
),
fa AS (
  SELECT product_key, month, feature, avg(rating) AS avg_rating, avg(response_time) AS avg_rt,
         count(*) AS complaints, CAST(sum(response_time) AS BIGINT) AS sum_rt
  FROM fc GROUP BY product_key, month, feature
),
fj AS (
  SELECT fa.*, coalesce(c.unit_cost, 10) AS unit_cost, c.unit_cost IS NOT NULL AS has_cost,
         fa.avg_rt * coalesce(c.unit_cost, 10) AS avg_cost
  FROM fa LEFT JOIN costs c ON fa.product_key = c.product_key AND fa.feature = c.feature
),
fm AS (
  SELECT *, CASE WHEN avg_cost <> 0 THEN avg_rating / avg_cost END AS rating_per_cost,
    avg(avg_rating) OVER (PARTITION BY product_key, month) AS mean_rating,
    avg(avg_cost) OVER (PARTITION BY product_key, month) AS mean_cost
  FROM fj
),
fs AS (
  SELECT *,
    round(CASE WHEN mean_rating <> 0 THEN (mean_rating - avg_rating) / mean_rating * 100 END, 6) + 0.0 AS rating_shortfall_pct,
    round(CASE WHEN mean_cost <> 0 THEN (avg_cost - mean_cost) / mean_cost * 100 END, 6) + 0.0 AS cost_excess_pct,
    CASE WHEN avg_cost = 0 AND avg_rating > 0 THEN CAST('inf' AS DOUBLE) ELSE rating_per_cost END AS score
  FROM fm
),
feat AS (
  SELECT product_key, month, feature, avg_rating, avg_cost, rating_per_cost,
    rating_shortfall_pct, cost_excess_pct,
    (row_number() OVER (PARTITION BY product_key, month ORDER BY score DESC NULLS LAST, feature) = 1)
      AND coalesce(score > 0, false) AS is_best,
    complaints, sum_rt, unit_cost, has_cost
  FROM fs
),
mr AS (
  SELECT product, mode, avg(rating) AS avg_rating, count(*) AS complaints
  FROM typed WHERE product IS NOT NULL AND mode IS NOT NULL AND rating IS NOT NULL
  GROUP BY product, mode
),
modes AS (
  SELECT product, mode, avg_rating,
    CAST(row_number() OVER (PARTITION BY lower(product) ORDER BY avg_rating DESC, mode, product) AS INTEGER) AS priority
  FROM mr
),
req AS (
  SELECT *,
    row_number() OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS seq,
    CASE WHEN regexp_full_match(menu_option, '[+-]?[0-9]+') THEN TRY_CAST(menu_option AS INTEGER) END AS option,
    CASE WHEN regexp_full_match(rate_text, '[+-]?[0-9]+') THEN TRY_CAST(rate_text AS INTEGER) END AS rate_num
  FROM report_requests
),
req_steps AS (
  SELECT *, CASE WHEN option = 5 THEN rate_num END AS new_rate,
    NOT coalesce(option IN (1, 2, 3, 4) OR (option = 5 AND rate_num IS NOT NULL), false) AS ends
  FROM req
),
req_state AS (
  SELECT *,
    min(CASE WHEN ends THEN seq END) OVER (PARTITION BY session_id) AS first_end,
    coalesce(last_value(new_rate IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 10) AS rate_in_effect
  FROM req_steps
),
replay AS (
  SELECT request_id, session_id, CAST(seq AS INTEGER) AS seq, option, status,
    CAST(CASE WHEN status = 'served' AND option = 1 THEN rate_in_effect
              WHEN status = 'rate_changed' THEN new_rate END AS INTEGER) AS rate_pct,
    product_text, month_text
  FROM (
    SELECT *, CASE WHEN seq > first_end THEN 'after_exit' WHEN ends THEN 'ended'
                   WHEN option IN (1, 2, 3) THEN 'served' WHEN option = 4 THEN 'folders_changed'
                   ELSE 'rate_changed' END AS status
    FROM req_state
  )
),
served_parts AS (
  SELECT request_id, option, rate_pct, lower(trim(product_text)) AS product_arg,
    string_split(trim(month_text), '/') AS parts
  FROM replay WHERE status = 'served'
),
served_args AS (
  SELECT request_id, option, rate_pct, product_arg,
    CASE WHEN len(parts) >= 2 AND m_num BETWEEN 1 AND 12 AND y_num IS NOT NULL AND (y_len <= 2 OR y_len = 4)
              AND (CASE WHEN y_len <= 2 THEN y_num + CASE WHEN y_num < 70 THEN 2000 ELSE 1900 END ELSE y_num END) >= 1
         THEN make_date(CASE WHEN y_len <= 2 THEN y_num + CASE WHEN y_num < 70 THEN 2000 ELSE 1900 END ELSE y_num END, m_num, 1)
    END AS month_arg
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[1]) AS INTEGER) END AS m_num,
      CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[2]) AS INTEGER) END AS y_num,
      length(regexp_extract(trim(parts[2]), '^[+-]?([0-9]+)$', 1)) AS y_len
    FROM served_parts
  )
)
