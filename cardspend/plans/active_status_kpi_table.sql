-- Six monthly KPIs over purchases through accounts whose status is active.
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
    AND lower(rtrim(a.status)) = 'activo'
)
SELECT month, segment, merchant_type,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(txn_id) AS BIGINT) AS transactions,
       CAST(count(txn_id) AS DOUBLE) / count(DISTINCT customer_id) AS avg_frequency,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_ticket,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month, segment) AS type_share
FROM base
GROUP BY month, segment, merchant_type
