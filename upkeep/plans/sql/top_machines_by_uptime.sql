-- The ten machines with the most uptime per platform.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), t AS (
  SELECT platform_id, node_id, sum(end_s - start_s) AS total_uptime_s FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY platform_id ORDER BY total_uptime_s DESC, node_id) AS rank FROM t
)
SELECT platform_id, CAST(rank AS INTEGER) AS rank, node_id, total_uptime_s FROM r WHERE rank <= 10
