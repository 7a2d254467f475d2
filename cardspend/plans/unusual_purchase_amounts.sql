-- Purchases whose log amount lies over three standard deviations above their merchant's mean.
WITH counted AS (SELECT * FROM purchases WHERE amount > 0 AND merchant_id IS NOT NULL),
usual AS (
  SELECT merchant_id, avg(ln(CAST(amount AS DOUBLE))) AS mean, stddev_samp(ln(CAST(amount AS DOUBLE))) AS spread
  FROM counted GROUP BY merchant_id HAVING count(DISTINCT amount) > 1
)
SELECT c.txn_id, c.account_id, c.merchant_id, c.purchase_date, c.amount, c.loaded_at,
       exp(u.mean) AS usual_amount, (ln(CAST(c.amount AS DOUBLE)) - u.mean) / u.spread AS score
FROM counted c JOIN usual u ON c.merchant_id = u.merchant_id
WHERE (ln(CAST(c.amount AS DOUBLE)) - u.mean) / u.spread > 3
