-- First and last sighting of each machine in the deduplicated events.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT node_id, count(*) AS events, min(start_s) AS first_seen_s,
       max(COALESCE(end_s, start_s)) AS last_seen_s, bool_or(end_s IS NULL) AS still_open,
       (max(COALESCE(end_s, start_s)) - min(start_s)) / 86400.0 AS lifetime_days
FROM ev GROUP BY node_id
