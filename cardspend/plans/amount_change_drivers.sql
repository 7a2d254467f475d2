-- Change of the total amount since the month before, split into customers, mix, frequency and ticket.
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
  SELECT month, segment, merchant_type, count(DISTINCT customer_id) AS c, count(*) AS n, sum(amount) AS a
  FROM base GROUP BY ALL
),
totals AS (SELECT month, sum(c) AS c, sum(a) AS a FROM cells GROUP BY month),
pairs AS (
  SELECT t1.month, t1.c AS n1, t0.c AS n0, t1.a AS a1, t0.a AS a0
  FROM totals t1 JOIN totals t0 ON t0.month = t1.month - INTERVAL 1 MONTH
),
names AS (SELECT DISTINCT segment, merchant_type FROM cells),
compared AS (
  SELECT p.*, coalesce(x.c, 0) AS c1, coalesce(y.c, 0) AS c0,
         coalesce(x.n / x.c, y.n / y.c) AS f1, coalesce(y.n / y.c, x.n / x.c) AS f0,
         coalesce(CAST(x.a AS DOUBLE) / x.n, CAST(y.a AS DOUBLE) / y.n) AS t1,
         coalesce(CAST(y.a AS DOUBLE) / y.n, CAST(x.a AS DOUBLE) / x.n) AS t0
  FROM pairs p CROSS JOIN names k
  LEFT JOIN cells x ON x.month = p.month AND x.segment IS NOT DISTINCT FROM k.segment AND x.merchant_type IS NOT DISTINCT FROM k.merchant_type
  LEFT JOIN cells y ON y.month = p.month - INTERVAL 1 MONTH AND y.segment IS NOT DISTINCT FROM k.segment AND y.merchant_type IS NOT DISTINCT FROM k.merchant_type
  WHERE x.c IS NOT NULL OR y.c IS NOT NULL
)
SELECT month, CAST(any_value(a1) - any_value(a0) AS DECIMAL(22,2)) AS amount_change,
       CAST((any_value(n1) - any_value(n0)) * any_value(a0) AS DOUBLE) / any_value(n0) AS customers_effect,
       sum((c1 - c0 * n1 / n0) * f0 * t0) AS mix_effect,
       sum(c1 * (f1 - f0) * t0) AS frequency_effect,
       sum(c1 * f1 * (t1 - t0)) AS ticket_effect
FROM compared
GROUP BY month
