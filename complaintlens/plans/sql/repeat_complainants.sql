links AS (SELECT DISTINCT complaint_id, customer_id FROM complaint_customers WHERE trim(complaint_id) <> '' AND customer_id IS NOT NULL),
linked AS (
  SELECT DISTINCT t.product, t.month, l.complaint_id, l.customer_id
  FROM typed t JOIN links l ON t.complaint_id = l.complaint_id
  WHERE t.product IS NOT NULL AND t.month IS NOT NULL
),
returned AS (
  SELECT a.product, a.month, a.customer_id
  FROM (SELECT DISTINCT product, month, customer_id FROM linked) a
  JOIN linked b ON a.product = b.product AND a.customer_id = b.customer_id AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
  GROUP BY ALL HAVING count(DISTINCT b.complaint_id) >= 2
)
SELECT l.product, l.month, count(DISTINCT l.complaint_id) AS complaints, count(DISTINCT l.customer_id) AS customers,
  count(*)::DOUBLE / count(DISTINCT l.customer_id) AS complaints_per_customer, count(DISTINCT r.customer_id) AS repeat_customers
FROM linked l LEFT JOIN returned r ON l.product = r.product AND l.month = r.month AND l.customer_id = r.customer_id
GROUP BY l.product, l.month
