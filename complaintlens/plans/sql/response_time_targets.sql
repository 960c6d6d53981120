times AS (
  SELECT product_key, feature, response_time AS target, count(*) AS n, sum(rating) AS total
  FROM fc GROUP BY ALL
),
sides AS (
  SELECT a.product_key, a.feature, a.target,
    sum(b.n) FILTER (b.target <= a.target) AS n1, sum(b.total) FILTER (b.target <= a.target) AS s1,
    sum(b.n) FILTER (b.target > a.target) AS n2, sum(b.total) FILTER (b.target > a.target) AS s2
  FROM times a JOIN times b USING (product_key, feature)
  GROUP BY ALL
),
splits AS (
  -- The squared differences are those around the common mean less gain / weight / all complaints.
  SELECT *, CAST((s1 * n2 - s2 * n1) * (s1 * n2 - s2 * n1) AS HUGEINT) AS gain, CAST(n1 * n2 AS HUGEINT) AS weight
  FROM sides WHERE n1 >= 5 AND n2 >= 5 AND s1 * n2 > s2 * n1
)
SELECT product_key, feature, target, CAST(n1 AS BIGINT) AS fast_complaints, CAST(n2 AS BIGINT) AS slow_complaints,
  s1 / n1 AS fast_rating, s2 / n2 AS slow_rating
FROM splits a
WHERE NOT EXISTS (
  SELECT 1 FROM splits b
  WHERE b.product_key = a.product_key AND b.feature = a.feature
    AND (b.gain * a.weight > a.gain * b.weight OR (b.gain * a.weight = a.gain * b.weight AND b.target < a.target))
)
