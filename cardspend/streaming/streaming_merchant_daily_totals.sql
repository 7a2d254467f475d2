-- Daily totals per merchant of rows loaded before the start (UTC) of the third day after purchase.
SELECT purchase_date, merchant_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM purchases
WHERE purchase_date IS NOT NULL AND merchant_id IS NOT NULL
  AND DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) < purchase_date + INTERVAL 3 DAY
GROUP BY 1, 2
