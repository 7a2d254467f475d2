-- Distinct active customers aged 30 to 40 on the purchase date who bought at a restaurant in
-- September 2024.
SELECT CAST(count(DISTINCT a.customer_id) AS BIGINT) AS unique_customers
FROM purchases p
JOIN accounts a ON p.account_id = a.account_id
WHERE p.purchase_date >= DATE '2024-09-01' AND p.purchase_date < DATE '2024-10-01'
  AND lower(rtrim(a.status)) = 'activo'
  AND year(p.purchase_date) - year(a.birth_date)
       - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                   > p.purchase_date THEN 1 ELSE 0 END BETWEEN 30 AND 40
  AND p.merchant_id IN (SELECT merchant_id FROM merchants WHERE lower(rtrim(merchant_type)) = 'restaurante')
