-- One row per event id.
SELECT event_id, node_id, platform_id, node_name, event_type, start_s, end_s, end_reason, logged_at
FROM node_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
