-- Each merchant_type's share of base rows and amount, ranked by row count.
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
SELECT merchant_type,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS txn_share,
       CAST(sum(amount) AS DOUBLE) / CAST(sum(sum(amount)) OVER () AS DOUBLE) AS amount_share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM base
GROUP BY merchant_type
