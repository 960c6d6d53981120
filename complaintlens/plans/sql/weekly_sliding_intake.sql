days AS (
  SELECT product, CAST(received_at AS DATE) AS d, count(*) AS n FROM typed WHERE product IS NOT NULL GROUP BY ALL
),
starts AS (
  SELECT product, d - CAST(k AS INTEGER) AS start_day, n FROM days, range(0, 7) AS t(k)
)
SELECT product, CAST(start_day AS TIMESTAMPTZ) AS window_start, CAST(start_day + 7 AS TIMESTAMPTZ) AS window_end,
  CAST(sum(n) AS BIGINT) AS complaints
FROM starts GROUP BY product, start_day
