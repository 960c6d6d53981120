SELECT product_key, month, CAST(sum(complaints) AS BIGINT) AS complaints,
  CAST(sum(sum_rt * unit_cost) AS BIGINT) AS total_cost,
  count(*) AS features,
  CAST(coalesce(sum(CASE WHEN NOT has_cost THEN complaints END), 0) AS BIGINT) AS default_costed
FROM feat GROUP BY product_key, month
