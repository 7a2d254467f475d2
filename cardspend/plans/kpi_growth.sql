-- Month-over-month change of transactions, amount and type share per segment and type.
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
),
cells AS (
  SELECT month, segment, merchant_type,
         count(txn_id) AS transactions, sum(amount) AS amount,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month, segment) AS share
  FROM base GROUP BY month, segment, merchant_type
)
SELECT c.month, c.segment, c.merchant_type,
       CASE WHEN p.transactions <> 0 THEN CAST(c.transactions AS DOUBLE) / p.transactions - 1 END AS txn_growth,
       CASE WHEN p.amount <> 0 THEN CAST(c.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) - 1 END AS amount_growth,
       c.share - p.share AS share_change
FROM cells c
LEFT JOIN cells p
  ON p.segment IS NOT DISTINCT FROM c.segment
 AND p.merchant_type IS NOT DISTINCT FROM c.merchant_type
 AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
