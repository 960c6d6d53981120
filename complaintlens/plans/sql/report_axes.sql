SELECT 'product' AS axis, product AS value, CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS position
FROM (SELECT DISTINCT product FROM report)
UNION ALL
SELECT 'month', strftime(month, '%-m/%y'), CAST(row_number() OVER (ORDER BY month) AS INTEGER)
FROM (SELECT DISTINCT month FROM report)
