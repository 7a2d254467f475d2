-- Rows and amount of each month's base: as built, without exact repeats in purchases, without exact
-- repeats in any table, and with each distinct purchase counted once.
WITH as_built AS (
  SELECT date_trunc('month', p.purchase_date) AS month, p.amount
  FROM purchases p
  JOIN accounts a ON p.account_id = a.account_id
  JOIN segments s ON a.customer_id = s.customer_id
  JOIN merchants m ON p.merchant_id = m.merchant_id
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01'
    AND p.amount > 0
    AND year(p.purchase_date) - year(a.birth_date)
           - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                       > p.purchase_date THEN 1 ELSE 0 END BETWEEN 18 AND 80
),
purchases_once AS (
  SELECT p.id, date_trunc('month', p.purchase_date) AS month, p.amount
  FROM (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM purchases)) p
  JOIN accounts a ON p.account_id = a.account_id
  JOIN segments s ON a.customer_id = s.customer_id
  JOIN merchants m ON p.merchant_id = m.merchant_id
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01'
    AND p.amount > 0
    AND year(p.purchase_date) - year(a.birth_date)
           - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                       > p.purchase_date THEN 1 ELSE 0 END BETWEEN 18 AND 80
),
tables_once AS (
  SELECT date_trunc('month', p.purchase_date) AS month, p.amount
  FROM (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM purchases)) p
  JOIN (SELECT DISTINCT * FROM accounts) a ON p.account_id = a.account_id
  JOIN (SELECT DISTINCT * FROM segments) s ON a.customer_id = s.customer_id
  JOIN (SELECT DISTINCT * FROM merchants) m ON p.merchant_id = m.merchant_id
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01'
    AND p.amount > 0
    AND year(p.purchase_date) - year(a.birth_date)
           - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                       > p.purchase_date THEN 1 ELSE 0 END BETWEEN 18 AND 80
)
SELECT CAST(month AS DATE) AS month, level, count(*) AS rows, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM (
  SELECT 'as_built' AS level, month, amount FROM as_built
  UNION ALL SELECT 'purchases_once', month, amount FROM purchases_once
  UNION ALL SELECT 'tables_once', month, amount FROM tables_once
  UNION ALL SELECT 'matched_once', month, amount FROM (SELECT DISTINCT id, month, amount FROM purchases_once)
)
GROUP BY month, level
