-- The 100 customers with the largest positive spend in [2023-01-01, 2023-07-01).
WITH spend AS (
  SELECT a.customer_id, CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_amount
  FROM purchases p JOIN accounts a ON p.account_id = a.account_id
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01' AND p.amount > 0
  GROUP BY a.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank, customer_id, total_amount
FROM spend
ORDER BY total_amount DESC, customer_id
LIMIT 100
