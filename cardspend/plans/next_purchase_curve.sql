-- Kaplan-Meier curve of the days until a customer of each segment buys again; the last wait of a
-- customer is unfinished and runs to 2023-06-30.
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
waits AS (
  SELECT segment, coalesce(following, DATE '2023-06-30') - purchase_date AS days, following IS NOT NULL AS done
  FROM (SELECT segment, purchase_date, lead(purchase_date) OVER (PARTITION BY customer_id, segment ORDER BY purchase_date) AS following
        FROM (SELECT DISTINCT customer_id, segment, purchase_date FROM base))
),
ends AS (SELECT segment, days, count(*) AS ended FROM waits WHERE done GROUP BY ALL),
steps AS (
  SELECT e.segment, e.days, e.ended,
         (SELECT count(*) FROM waits w WHERE w.segment IS NOT DISTINCT FROM e.segment AND w.days >= e.days) AS at_risk
  FROM ends e
)
SELECT s.segment, CAST(s.days AS INTEGER) AS days, CAST(s.at_risk AS BIGINT) AS at_risk, CAST(s.ended AS BIGINT) AS ended,
       (SELECT product(1 - CAST(e.ended AS DOUBLE) / e.at_risk) FROM steps e
        WHERE e.segment IS NOT DISTINCT FROM s.segment AND e.days <= s.days) AS still_waiting
FROM steps s
