ordered AS (
  SELECT product, received_at,
    CASE WHEN lag(received_at) OVER (PARTITION BY product ORDER BY received_at) IS NULL
           OR received_at - lag(received_at) OVER (PARTITION BY product ORDER BY received_at) > INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM typed WHERE product IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY product ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS burst FROM ordered
)
SELECT product, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS complaints
FROM numbered GROUP BY product, burst HAVING count(*) >= 5
