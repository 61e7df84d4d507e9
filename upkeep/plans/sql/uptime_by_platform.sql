-- Machines, up intervals and uptime per platform, platforms without events included.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), up AS (
  SELECT * FROM ev WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
), a AS (
  SELECT platform_id, count(DISTINCT node_id) AS machines, count(*) AS up_intervals,
         sum(end_s - start_s) AS total_uptime_s FROM up GROUP BY platform_id
), ids AS (SELECT platform_id FROM platforms UNION SELECT platform_id FROM node_events)
SELECT ids.platform_id, p.platform_name, COALESCE(a.machines, 0) AS machines,
       COALESCE(a.up_intervals, 0) AS up_intervals, COALESCE(a.total_uptime_s, 0.0) AS total_uptime_s
FROM ids LEFT JOIN platforms p USING (platform_id) LEFT JOIN a USING (platform_id)
