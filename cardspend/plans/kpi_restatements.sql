-- Monthly KPIs as they stood at every month-end close after which rows entered the cell.
-- Base rows: in-period purchases with positive amounts joined to accounts, segments and
-- merchants, for customers aged 18 to 80 on the purchase date.
WITH base AS (
  SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month, a.customer_id, s.segment, m.merchant_type,
         p.txn_id, p.amount,
         (SELECT min(c) FROM (SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2035-01-01', INTERVAL 1 MONTH)) AS c)
          WHERE c > CAST(p.loaded_at AS TIMESTAMP) AND c > p.purchase_date) AS entered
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
closes AS (SELECT DISTINCT month, segment, merchant_type, entered FROM base),
versions AS (
  SELECT c.month, c.segment, c.merchant_type, c.entered, count(DISTINCT b.customer_id) AS active_customers,
         count(b.txn_id) AS transactions, sum(b.amount) AS total_amount
  FROM closes c
  JOIN base b ON b.month = c.month AND b.segment IS NOT DISTINCT FROM c.segment
             AND b.merchant_type IS NOT DISTINCT FROM c.merchant_type AND b.entered <= c.entered
  GROUP BY ALL
)
SELECT month, segment, merchant_type, CAST(entered AS DATE) AS close_date, active_customers, transactions,
       CAST(total_amount AS DECIMAL(22,2)) AS total_amount,
       CAST(total_amount - lag(total_amount) OVER (PARTITION BY month, segment, merchant_type ORDER BY entered)
            AS DECIMAL(22,2)) AS restated_amount
FROM versions
