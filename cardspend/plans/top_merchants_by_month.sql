-- Per month of [2023-01-01, 2023-07-01), the ten merchants with the largest positive amount.
WITH totals AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, merchant_id,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, CAST(count(*) AS BIGINT) AS purchases
  FROM purchases
  WHERE purchase_date >= DATE '2023-01-01' AND purchase_date < DATE '2023-07-01' AND amount > 0
    AND merchant_id IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, merchant_id) AS INTEGER) AS rank
  FROM totals
)
SELECT month, rank, merchant_id, total_amount, purchases FROM ranked WHERE rank <= 10
