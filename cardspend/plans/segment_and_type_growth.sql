-- Size, share and month-over-month change of each merchant type and each segment as a whole.
-- Base rows: in-period purchases with positive amounts joined to accounts, segments and
-- merchants, for customers aged 18 to 80 on the purchase date.
WITH base AS (
  SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month,
         a.customer_id, s.segment, m.merchant_type, p.txn_id, p.amount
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
long AS (
  SELECT 'merchant_type' AS dimension, merchant_type AS value, month, txn_id, amount FROM base
  UNION ALL SELECT 'segment', segment, month, txn_id, amount FROM base
),
cells AS (
  SELECT dimension, value, month, count(txn_id) AS transactions, sum(amount) AS total_amount,
         CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM base b WHERE b.month = l.month) AS row_share
  FROM long l GROUP BY dimension, value, month
)
SELECT c.dimension, c.value, c.month, CAST(c.transactions AS BIGINT) AS transactions,
       CAST(c.total_amount AS DECIMAL(22,2)) AS total_amount, c.row_share,
       CASE WHEN p.transactions <> 0 THEN CAST(c.transactions AS DOUBLE) / p.transactions - 1 END AS txn_growth,
       CAST(c.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) - 1 AS amount_growth,
       c.row_share - p.row_share AS share_change
FROM cells c
LEFT JOIN cells p
  ON p.dimension = c.dimension AND p.value IS NOT DISTINCT FROM c.value
 AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
