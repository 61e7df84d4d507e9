-- Consecutive event-type pairs per machine, counted per platform of the later event.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), s AS (
  SELECT platform_id, event_type AS to_type,
         lag(event_type) OVER (PARTITION BY node_id ORDER BY start_s, event_id) AS from_type
  FROM ev WHERE event_type IS NOT NULL
), c AS (
  SELECT platform_id, from_type, to_type, count(*) AS transitions FROM s
  WHERE from_type IS NOT NULL GROUP BY ALL
)
SELECT platform_id, from_type, to_type, transitions,
       transitions / sum(transitions) OVER (PARTITION BY platform_id, from_type) AS probability
FROM c
