-- Mean up and down period lengths per machine.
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
), gp AS (
  SELECT node_id, lead(merged_start_s) OVER (PARTITION BY node_id ORDER BY merged_start_s) - merged_end_s AS gap_s
  FROM m
)
SELECT u.node_id, u.up_periods, u.mean_up_s, COALESCE(d.down_periods, 0) AS down_periods, d.mean_down_s
FROM (SELECT node_id, count(*) AS up_periods, avg(merged_end_s - merged_start_s) AS mean_up_s FROM m GROUP BY node_id) u
LEFT JOIN (SELECT node_id, count(gap_s) AS down_periods, avg(gap_s) AS mean_down_s FROM gp WHERE gap_s IS NOT NULL GROUP BY node_id) d
  USING (node_id)
