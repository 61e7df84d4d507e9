-- Overlapping pairs of up intervals per machine, by brute force over all pairs.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), iv AS (
  SELECT event_id, node_id, start_s, end_s FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
)
SELECT a.node_id, count(*) AS overlapping_pairs,
       sum(least(a.end_s, b.end_s) - greatest(a.start_s, b.start_s)) AS overlap_s
FROM iv a JOIN iv b
  ON a.node_id = b.node_id AND a.event_id < b.event_id
 AND least(a.end_s, b.end_s) - greatest(a.start_s, b.start_s) > 0
GROUP BY a.node_id
