best AS (SELECT product_key, month, feature AS best FROM feat WHERE is_best)
SELECT b.product_key, b.month, p.best AS previous_best, b.best
FROM best b JOIN best p ON p.product_key = b.product_key AND p.month = b.month - INTERVAL 1 MONTH
WHERE p.best <> b.best
