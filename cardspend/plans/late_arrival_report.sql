-- Rows and amount per purchase month and landing-delay band (UTC load date minus purchase date).
WITH r AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         (DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)) - purchase_date AS delay,
         amount
  FROM purchases
  WHERE purchase_date >= DATE '2022-07-01' AND purchase_date <= DATE '2024-12-31'
)
SELECT month,
       CASE WHEN delay <= 2 THEN 'on_time' WHEN delay <= 30 THEN 'd3_30' WHEN delay <= 90 THEN 'd31_90' ELSE 'over_90' END AS band,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM r GROUP BY 1, 2
