-- Uptime rank and percent rank of each machine within its platform.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), t AS (
  SELECT platform_id, node_id, sum(end_s - start_s) AS total_uptime_s FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s GROUP BY ALL
)
SELECT platform_id, node_id, total_uptime_s,
       CAST(rank() OVER (PARTITION BY platform_id ORDER BY total_uptime_s DESC) AS INTEGER) AS uptime_rank,
       CASE WHEN count(*) OVER (PARTITION BY platform_id) > 1
            THEN (rank() OVER (PARTITION BY platform_id ORDER BY total_uptime_s DESC) - 1)
                 / (count(*) OVER (PARTITION BY platform_id) - 1)
            ELSE 0.0 END AS percent_rank
FROM t
