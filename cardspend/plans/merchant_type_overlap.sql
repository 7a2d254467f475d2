-- Customers that pairs of merchant types share, against what independent choices would give.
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
used AS (
  SELECT DISTINCT customer_id, lower(nfc_normalize(trim(merchant_type))) AS type FROM base WHERE merchant_type IS NOT NULL
),
sizes AS (SELECT type, count(*) AS customers FROM used GROUP BY type)
SELECT a.type AS type_a, b.type AS type_b, CAST(sa.customers AS BIGINT) AS customers_a,
       CAST(sb.customers AS BIGINT) AS customers_b, CAST(count(*) AS BIGINT) AS customers_both,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM base)
         / (CAST(sa.customers AS DOUBLE) * sb.customers) AS lift
FROM used a
JOIN used b ON a.customer_id = b.customer_id AND a.type < b.type
JOIN sizes sa ON sa.type = a.type
JOIN sizes sb ON sb.type = b.type
GROUP BY a.type, b.type, sa.customers, sb.customers
