-- Events ending before they start.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT event_id, node_id, event_type, start_s, end_s, start_s - end_s AS skew_s FROM ev WHERE end_s < start_s
