-- Every stored spelling of the label columns with its canonical form and variant count.
WITH v AS (
  SELECT 'accounts' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows FROM accounts WHERE status IS NOT NULL GROUP BY status
  UNION ALL SELECT 'segments', 'segment', segment, count(*) FROM segments WHERE segment IS NOT NULL GROUP BY segment
  UNION ALL SELECT 'segments', 'status', status, count(*) FROM segments WHERE status IS NOT NULL GROUP BY status
  UNION ALL SELECT 'merchants', 'merchant_type', merchant_type, count(*) FROM merchants WHERE merchant_type IS NOT NULL GROUP BY merchant_type
)
SELECT table_name, column_name, value, lower(nfc_normalize(trim(value))) AS canonical, CAST(rows AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY table_name, column_name, lower(nfc_normalize(trim(value)))) AS BIGINT) AS variants
FROM v
