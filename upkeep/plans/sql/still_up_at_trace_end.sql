-- Machines with open up events.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT node_id, count(*) AS open_events, max(start_s) AS open_since_s FROM ev
WHERE event_type = 1 AND end_s IS NULL GROUP BY node_id
