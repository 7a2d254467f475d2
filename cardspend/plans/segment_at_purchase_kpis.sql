-- Monthly KPIs by the canonical segments that the latest snapshot before each purchase gives.
WITH labels AS (
  SELECT DISTINCT customer_id, snapshot_date, lower(nfc_normalize(trim(segment))) AS segment
  FROM segment_snapshots WHERE segment IS NOT NULL
),
dated AS (
  SELECT p.*, (SELECT max(snapshot_date) FROM segment_snapshots s WHERE s.snapshot_date <= p.purchase_date) AS snapshot_date
  FROM purchases p
  WHERE p.purchase_date >= DATE '2023-01-01' AND p.purchase_date < DATE '2023-07-01' AND p.amount > 0
)
SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month, l.segment,
       lower(nfc_normalize(trim(m.merchant_type))) AS merchant_type,
       CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_customers,
       CAST(count(p.txn_id) AS BIGINT) AS transactions,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_amount
FROM dated p
JOIN accounts a ON p.account_id = a.account_id
JOIN merchants m ON p.merchant_id = m.merchant_id
JOIN labels l ON l.customer_id = a.customer_id AND l.snapshot_date = p.snapshot_date
WHERE year(p.purchase_date) - year(a.birth_date)
        - CASE WHEN a.birth_date + to_years(CAST(year(p.purchase_date) - year(a.birth_date) AS INTEGER))
                    > p.purchase_date THEN 1 ELSE 0 END BETWEEN 18 AND 80
GROUP BY ALL
