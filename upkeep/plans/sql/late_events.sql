-- Events logged more than one day after they ended.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT event_id, node_id, platform_id, end_s, logged_at, epoch_us(logged_at) / 1e6 - end_s AS lateness_s
FROM ev WHERE end_s IS NOT NULL AND epoch_us(logged_at) / 1e6 - end_s > 86400
