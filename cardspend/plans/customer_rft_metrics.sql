-- Recency to 2023-06-30, base rows and mean amount rounded half away from zero, per
-- customer and segment.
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
SELECT customer_id, segment,
       CAST(DATE '2023-06-30' - max(purchase_date) AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(CAST(((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_ticket
FROM base
GROUP BY customer_id, segment
