-- Households: customers linked through shared accounts, followed transitively; the group id is
-- the smallest customer id of the group.
WITH RECURSIVE links AS (
  SELECT DISTINCT a1.customer_id AS c1, a2.customer_id AS c2
  FROM accounts a1 JOIN accounts a2 ON a1.account_id = a2.account_id
),
reach(c, r) AS (
  SELECT c1, c2 FROM links
  UNION
  SELECT reach.c, links.c2 FROM reach JOIN links ON reach.r = links.c1
)
SELECT c AS customer_id, CAST(min(r) AS BIGINT) AS group_id, CAST(count(DISTINCT r) AS BIGINT) AS group_size
FROM reach
GROUP BY c
