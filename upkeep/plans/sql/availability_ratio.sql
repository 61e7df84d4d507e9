-- Share of each machine's observed span covered by merged uptime.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), iv AS (
  SELECT event_id, node_id, start_s, end_s FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
), o AS (
  SELECT *, max(end_s) OVER (PARTITION BY node_id ORDER BY start_s, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM iv
), g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY node_id ORDER BY start_s, event_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
), m AS (
  SELECT node_id, grp, min(start_s) AS merged_start_s, max(end_s) AS merged_end_s, count(*) AS pieces
  FROM g GROUP BY node_id, grp
), a AS (
  SELECT node_id, sum(merged_end_s - merged_start_s) AS union_uptime_s,
         min(merged_start_s) AS first_start_s, max(merged_end_s) AS last_end_s
  FROM m GROUP BY node_id
)
SELECT node_id, union_uptime_s, first_start_s, last_end_s, last_end_s - first_start_s AS span_s,
       CASE WHEN last_end_s - first_start_s <> 0 THEN union_uptime_s / (last_end_s - first_start_s) END AS availability
FROM a
