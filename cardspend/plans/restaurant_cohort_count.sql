-- Distinct active customers born 1986-01-09..1996-01-09 who bought at a restaurant in September 2024.
SELECT CAST(count(DISTINCT a.customer_id) AS BIGINT) AS unique_customers
FROM purchases p
JOIN accounts a ON p.account_id = a.account_id
WHERE p.purchase_date >= DATE '2024-09-01' AND p.purchase_date < DATE '2024-10-01'
  AND lower(rtrim(a.status)) = 'activo'
  AND a.birth_date BETWEEN DATE '1986-01-09' AND DATE '1996-01-09'
  AND p.merchant_id IN (SELECT merchant_id FROM merchants WHERE lower(rtrim(merchant_type)) = 'restaurante')
