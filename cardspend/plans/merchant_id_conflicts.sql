-- Merchant ids on several rows that are not all identical.
WITH per_id AS (
  SELECT merchant_id, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(DISTINCT merchant_name) AS BIGINT) AS n_names,
         CAST(count(DISTINCT merchant_type) AS BIGINT) AS n_types
  FROM merchants GROUP BY merchant_id
),
variants AS (
  SELECT merchant_id, count(*) AS n
  FROM (SELECT DISTINCT merchant_id, merchant_name, merchant_type FROM merchants)
  GROUP BY merchant_id
)
SELECT p.merchant_id, p.n_rows, p.n_names, p.n_types
FROM per_id p JOIN variants v ON v.merchant_id = p.merchant_id
WHERE v.n > 1
