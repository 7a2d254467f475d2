-- Longest runs of neighbouring snapshots in which a customer has the same canonical segments.
WITH dates AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following
  FROM (SELECT DISTINCT snapshot_date FROM segment_snapshots)
),
states AS (
  SELECT customer_id, snapshot_date, list_sort(list(DISTINCT lower(nfc_normalize(trim(segment))))) AS segments
  FROM segment_snapshots WHERE segment IS NOT NULL
  GROUP BY customer_id, snapshot_date
),
steps AS (
  SELECT s.*, d.number, d.following,
         lag(d.number) OVER w AS earlier_number, lag(s.segments) OVER w AS earlier_segments
  FROM states s JOIN dates d USING (snapshot_date)
  WINDOW w AS (PARTITION BY s.customer_id ORDER BY d.number)
),
runs AS (
  SELECT *, sum(CASE WHEN earlier_number = number - 1 AND earlier_segments = segments THEN 0 ELSE 1 END)
              OVER (PARTITION BY customer_id ORDER BY number) AS run
  FROM steps
)
SELECT customer_id, any_value(segments) AS segments, min(snapshot_date) AS valid_from,
       CAST(arg_max(struct_pack(d := following), number).d - INTERVAL 1 DAY AS DATE) AS valid_to
FROM runs
GROUP BY customer_id, run
