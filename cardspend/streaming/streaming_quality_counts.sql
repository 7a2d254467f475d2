-- Incident counts per UTC load date of purchase rows.
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(p.loaded_at) / 86400000000) AS INTEGER) AS load_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE p.amount <= 0) AS BIGINT) AS nonpositive_amount,
       CAST(count(*) FILTER (WHERE p.purchase_date IS NULL) AS BIGINT) AS missing_date,
       CAST(count(*) FILTER (WHERE p.amount IS NULL) AS BIGINT) AS missing_amount,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)) AS BIGINT) AS unknown_account,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = p.merchant_id)) AS BIGINT) AS unknown_merchant,
       CAST(count(*) FILTER (WHERE (DATE '1970-01-01' + CAST(floor(epoch_us(p.loaded_at) / 86400000000) AS INTEGER)) - p.purchase_date > 2) AS BIGINT) AS late_rows
FROM purchases p
GROUP BY 1
