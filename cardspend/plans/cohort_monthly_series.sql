-- Distinct active customers born 1986-01-09..1996-01-09 per month of 2024 and merchant type.
SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month, m.merchant_type,
       CAST(count(DISTINCT a.customer_id) AS BIGINT) AS unique_customers
FROM purchases p
JOIN accounts a ON p.account_id = a.account_id
JOIN merchants m ON p.merchant_id = m.merchant_id
WHERE p.purchase_date >= DATE '2024-01-01' AND p.purchase_date < DATE '2025-01-01'
  AND lower(rtrim(a.status)) = 'activo'
  AND a.birth_date BETWEEN DATE '1986-01-09' AND DATE '1996-01-09'
GROUP BY 1, 2
