-- Monthly active customers, those also active the previous month, and the retention rate.
WITH active AS (
  SELECT DISTINCT a.customer_id, CAST(date_trunc('month', p.purchase_date) AS DATE) AS month
  FROM purchases p JOIN accounts a ON p.account_id = a.account_id
  WHERE p.purchase_date >= DATE '2022-07-01' AND p.purchase_date < DATE '2025-01-01' AND p.amount > 0
),
counts AS (SELECT month, count(*) AS active_customers FROM active GROUP BY month),
kept AS (
  SELECT c.month, count(*) AS retained_customers
  FROM active c JOIN active p ON p.customer_id = c.customer_id AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY c.month
)
SELECT c.month, CAST(c.active_customers AS BIGINT) AS active_customers,
       CAST(coalesce(k.retained_customers, 0) AS BIGINT) AS retained_customers,
       CASE WHEN b.active_customers <> 0 THEN CAST(coalesce(k.retained_customers, 0) AS DOUBLE) / b.active_customers END AS retention_rate
FROM counts c
LEFT JOIN kept k ON k.month = c.month
LEFT JOIN counts b ON b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
