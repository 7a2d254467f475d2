-- Customers whose distinct canonical statuses differ between accounts and segments.
WITH a AS (
  SELECT customer_id, list_sort(list_distinct(list(lower(nfc_normalize(trim(status)))))) AS account_statuses
  FROM accounts WHERE status IS NOT NULL GROUP BY customer_id
),
s AS (
  SELECT customer_id, list_sort(list_distinct(list(lower(nfc_normalize(trim(status)))))) AS segment_statuses
  FROM segments WHERE status IS NOT NULL GROUP BY customer_id
)
SELECT a.customer_id, a.account_statuses, s.segment_statuses
FROM a JOIN s ON a.customer_id = s.customer_id
WHERE a.account_statuses <> s.segment_statuses
