-- Machines with events and no catalog row.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT node_id, count(*) AS events, min(start_s) AS first_start_s, max(start_s) AS last_start_s
FROM ev WHERE node_id NOT IN (SELECT node_id FROM node_catalog) GROUP BY node_id
