reasons AS (
  SELECT source_file, line_no, received_at,
    CASE WHEN date_text IS NULL OR trim(date_text) = '' THEN 'month_missing'
         WHEN month IS NULL THEN 'month_invalid' END AS f_month,
    CASE WHEN product IS NULL THEN 'product_missing' END AS f_product,
    CASE WHEN feature IS NULL THEN 'feature_missing' END AS f_feature,
    CASE WHEN mode IS NULL THEN 'mode_missing' END AS f_mode,
    CASE WHEN response_time_text IS NULL OR trim(response_time_text) = '' THEN 'response_time_missing'
         WHEN response_time IS NULL THEN 'response_time_invalid' END AS f_rt,
    CASE WHEN rating_text IS NULL OR trim(rating_text) = '' THEN 'rating_missing'
         WHEN rating IS NULL THEN 'rating_invalid' END AS f_rating
  FROM typed
)
SELECT source_file, line_no, received_at, 'stability' AS report, coalesce(f_month, f_product) AS reason
FROM reasons WHERE coalesce(f_month, f_product) IS NOT NULL
UNION ALL
SELECT source_file, line_no, received_at, 'feature', coalesce(f_month, f_product, f_feature, f_rt, f_rating)
FROM reasons WHERE coalesce(f_month, f_product, f_feature, f_rt, f_rating) IS NOT NULL
UNION ALL
SELECT source_file, line_no, received_at, 'mode', coalesce(f_product, f_mode, f_rating)
FROM reasons WHERE coalesce(f_product, f_mode, f_rating) IS NOT NULL
