-- Five data-quality rules for [2023-01-01, 2023-07-01) with incidents, population and rate.
WITH joined AS (
  SELECT a.customer_id,
         lower(rtrim(a.status)) = 'inactivo' AS inactive,
         year(p.purchase_date) - year(a.birth_date)
       - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                   > p.purchase_date THEN 1 ELSE 0 END AS age
  FROM purchases p JOIN accounts a ON p.account_id = a.account_id
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01'
),
counts AS (
  SELECT 'out_of_period' AS rule,
         (SELECT count(*) FROM purchases WHERE purchase_date < DATE '2023-01-01' OR purchase_date >= DATE '2023-07-01') AS incidents,
         (SELECT count(*) FROM purchases) AS population
  UNION ALL
  SELECT 'nonpositive_amount', (SELECT count(*) FROM purchases WHERE amount <= 0), (SELECT count(*) FROM purchases)
  UNION ALL
  SELECT 'inactive_customers', (SELECT count(DISTINCT customer_id) FROM joined WHERE inactive),
         (SELECT count(DISTINCT customer_id) FROM joined)
  UNION ALL
  SELECT 'inactive_transactions', (SELECT count(*) FROM joined WHERE inactive),
         (SELECT count(*) FROM purchases WHERE purchase_date >= DATE '2023-01-01' AND purchase_date < DATE '2023-07-01')
  UNION ALL
  SELECT 'implausible_age', (SELECT count(DISTINCT customer_id) FROM joined WHERE age < 18 OR age > 80),
         (SELECT count(DISTINCT customer_id) FROM joined)
)
SELECT rule, CAST(incidents AS BIGINT) AS incidents, CAST(population AS BIGINT) AS population,
       CASE WHEN population <> 0 THEN CAST(incidents AS DOUBLE) / population END AS rate
FROM counts
