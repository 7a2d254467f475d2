-- Spells of activity: purchases of a customer between waits longer than four times its median wait.
WITH daily AS (
  SELECT a.customer_id, p.purchase_date, count(*) AS purchases, sum(p.amount) AS total_amount
  FROM purchases p JOIN (SELECT DISTINCT account_id, customer_id FROM accounts) a ON p.account_id = a.account_id
  WHERE p.amount > 0 AND p.purchase_date BETWEEN DATE '2022-07-01' AND DATE '2024-12-31'
  GROUP BY ALL
),
waits AS (
  SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS wait FROM daily
),
usual AS (SELECT customer_id, median(wait) AS usual FROM waits GROUP BY customer_id),
spells AS (
  SELECT w.*, sum(CASE WHEN wait > 4 * usual THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS spell
  FROM waits w JOIN usual USING (customer_id)
)
SELECT customer_id, min(purchase_date) AS spell_start, max(purchase_date) AS spell_end,
       CAST(count(*) AS BIGINT) AS active_days, CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
FROM spells
GROUP BY customer_id, spell
