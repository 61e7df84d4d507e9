-- Five-minute windows in which three or more machines of a platform failed.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT platform_id, CAST(floor(end_s / 300) AS BIGINT) * 300 AS window_start_s,
       count(DISTINCT node_id) AS machines, count(*) AS failures
FROM ev WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
GROUP BY ALL HAVING count(DISTINCT node_id) >= 3
