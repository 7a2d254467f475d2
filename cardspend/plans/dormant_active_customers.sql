-- Customers with an active account row and no purchase in [2023-01-01, 2023-07-01) on any account.
SELECT DISTINCT a.customer_id
FROM accounts a
WHERE lower(rtrim(a.status)) = 'activo'
  AND NOT EXISTS (
    SELECT 1 FROM accounts a2 JOIN purchases p ON p.account_id = a2.account_id
    WHERE a2.customer_id = a.customer_id
      AND p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01')
