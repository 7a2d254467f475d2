-- Five data-quality rules per purchase month over all dates; a null date forms the null month.
WITH p AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, account_id, purchase_date, amount
  FROM purchases
),
row_rules AS (
  SELECT month,
         count(*) AS all_rows,
         count(*) FILTER (WHERE amount <= 0) AS nonpositive,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)) AS unknown
  FROM p
  GROUP BY month
),
joined AS (
  SELECT p.month, a.customer_id,
         coalesce(lower(rtrim(a.status)) = 'inactivo', false) AS inactive,
         year(p.purchase_date) - year(a.birth_date)
       - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                   > p.purchase_date THEN 1 ELSE 0 END AS age
  FROM p JOIN accounts a ON p.account_id = a.account_id
),
customer_rules AS (
  SELECT month,
         count(DISTINCT customer_id) AS customers,
         count(*) FILTER (WHERE inactive) AS inactive_rows,
         count(DISTINCT customer_id) FILTER (WHERE inactive) AS inactive_customers,
         count(DISTINCT customer_id) FILTER (WHERE age < 18 OR age > 80) AS implausible
  FROM joined
  GROUP BY month
),
months AS (
  SELECT r.month, r.all_rows, r.nonpositive, r.unknown,
         coalesce(c.customers, 0) AS customers, coalesce(c.inactive_rows, 0) AS inactive_rows,
         coalesce(c.inactive_customers, 0) AS inactive_customers, coalesce(c.implausible, 0) AS implausible
  FROM row_rules r LEFT JOIN customer_rules c ON r.month IS NOT DISTINCT FROM c.month
),
counts AS (
  SELECT month, 'nonpositive_amount' AS rule, nonpositive AS incidents, all_rows AS population FROM months
  UNION ALL SELECT month, 'unknown_account', unknown, all_rows FROM months
  UNION ALL SELECT month, 'inactive_transactions', inactive_rows, all_rows FROM months
  UNION ALL SELECT month, 'inactive_customers', inactive_customers, customers FROM months
  UNION ALL SELECT month, 'implausible_age', implausible, customers FROM months
)
SELECT month, rule, CAST(incidents AS BIGINT) AS incidents, CAST(population AS BIGINT) AS population,
       CASE WHEN population <> 0 THEN CAST(incidents AS DOUBLE) / population END AS rate
FROM counts
