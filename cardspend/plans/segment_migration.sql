-- Customers whose distinct canonical segments differ between the two segment snapshots.
WITH earlier AS (
  SELECT customer_id, list_sort(list(DISTINCT lower(nfc_normalize(trim(segment))))) AS segments
  FROM segments_prior WHERE segment IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
),
later AS (
  SELECT customer_id, list_sort(list(DISTINCT lower(nfc_normalize(trim(segment))))) AS segments
  FROM segments WHERE segment IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT e.customer_id, e.segments AS from_segments, l.segments AS to_segments
FROM earlier e JOIN later l ON e.customer_id = l.customer_id
WHERE e.segments <> l.segments
