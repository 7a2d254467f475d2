-- Monthly positive spend through inactive accounts rows, 2022-07-01 to 2024-12-31.
SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS customers,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_amount
FROM purchases p JOIN accounts a ON p.account_id = a.account_id
WHERE p.purchase_date >= DATE '2022-07-01' AND p.purchase_date < DATE '2025-01-01' AND p.amount > 0
  AND lower(rtrim(a.status)) = 'inactivo'
GROUP BY 1
