-- Customers by month of first activity, counted in each later active month.
WITH active AS (
  SELECT DISTINCT a.customer_id, CAST(date_trunc('month', p.purchase_date) AS DATE) AS month
  FROM purchases p JOIN accounts a ON p.account_id = a.account_id
  WHERE p.purchase_date >= DATE '2022-07-01' AND p.purchase_date < DATE '2025-01-01' AND p.amount > 0
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT f.cohort_month,
       CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS months_since,
       CAST(count(DISTINCT a.customer_id) AS BIGINT) AS customers
FROM active a JOIN first f ON a.customer_id = f.customer_id
GROUP BY 1, 2
