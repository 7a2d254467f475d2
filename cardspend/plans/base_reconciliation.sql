-- One outcome for every raw purchase: kept in the analytic base, or the first reason to drop it.
WITH numbered AS (SELECT row_number() OVER () AS id, * FROM purchases),
profiles AS (
  SELECT p.id, count(s.customer_id) AS segments,
         count(s.customer_id) FILTER (year(p.purchase_date) - year(a.birth_date)
           - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                       > p.purchase_date THEN 1 ELSE 0 END BETWEEN 18 AND 80) AS valid
  FROM numbered p
  JOIN accounts a ON p.account_id = a.account_id
  LEFT JOIN segments s ON a.customer_id = s.customer_id
  GROUP BY p.id
),
sellers AS (SELECT merchant_id, count(*) AS n FROM merchants GROUP BY merchant_id),
judged AS (
  SELECT CASE
           WHEN p.purchase_date IS NULL THEN 'missing_date'
           WHEN p.purchase_date < DATE '2023-01-01' OR p.purchase_date >= DATE '2023-07-01' THEN 'out_of_period'
           WHEN p.amount IS NULL OR p.amount <= 0 THEN 'invalid_amount'
           WHEN f.id IS NULL THEN 'unknown_account'
           WHEN m.merchant_id IS NULL THEN 'unknown_merchant'
           WHEN f.segments = 0 THEN 'no_segment'
           WHEN f.valid = 0 THEN 'implausible_age'
           ELSE 'kept'
         END AS outcome, p.amount, f.valid * m.n AS base_rows
  FROM numbered p
  LEFT JOIN profiles f ON f.id = p.id
  LEFT JOIN sellers m ON m.merchant_id = p.merchant_id
)
SELECT o.outcome, CAST(count(j.outcome) AS BIGINT) AS purchases,
       CAST(coalesce(sum(j.amount), 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(coalesce(sum(j.base_rows) FILTER (o.outcome = 'kept'), 0) AS BIGINT) AS base_rows
FROM (VALUES ('missing_date'), ('out_of_period'), ('invalid_amount'), ('unknown_account'),
             ('unknown_merchant'), ('no_segment'), ('implausible_age'), ('kept')) o(outcome)
LEFT JOIN judged j ON j.outcome = o.outcome
GROUP BY o.outcome
