totals AS (
  SELECT product_key, feature, CAST(sum(sum_rt * unit_cost) AS BIGINT) AS total_cost
  FROM feat GROUP BY product_key, feature
)
SELECT * FROM (
  SELECT product_key, feature, total_cost,
    CAST(row_number() OVER (PARTITION BY product_key ORDER BY total_cost DESC, feature) AS INTEGER) AS rank
  FROM totals
) WHERE rank <= 3
