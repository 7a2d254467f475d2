-- Total amount per (segment, merchant_type), one column per month of the period.
-- Base rows: in-period purchases with positive amounts joined to accounts, segments and
-- merchants, for customers aged 18 to 80 on the purchase date.
WITH base AS (
  SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month,
         a.customer_id, s.segment, m.merchant_type, p.txn_id, p.purchase_date, p.amount
  FROM purchases p
  JOIN accounts a ON p.account_id = a.account_id
  JOIN segments s ON a.customer_id = s.customer_id
  JOIN merchants m ON p.merchant_id = m.merchant_id
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01'
    AND p.amount > 0
    AND year(p.purchase_date) - year(a.birth_date)
           - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                       > p.purchase_date THEN 1 ELSE 0 END BETWEEN 18 AND 80
)
SELECT segment, merchant_type,
       CAST(sum(amount) FILTER (WHERE month = DATE '2023-01-01') AS DECIMAL(22,2)) AS m_2023_01,
       CAST(sum(amount) FILTER (WHERE month = DATE '2023-02-01') AS DECIMAL(22,2)) AS m_2023_02,
       CAST(sum(amount) FILTER (WHERE month = DATE '2023-03-01') AS DECIMAL(22,2)) AS m_2023_03,
       CAST(sum(amount) FILTER (WHERE month = DATE '2023-04-01') AS DECIMAL(22,2)) AS m_2023_04,
       CAST(sum(amount) FILTER (WHERE month = DATE '2023-05-01') AS DECIMAL(22,2)) AS m_2023_05,
       CAST(sum(amount) FILTER (WHERE month = DATE '2023-06-01') AS DECIMAL(22,2)) AS m_2023_06
FROM base
GROUP BY segment, merchant_type
