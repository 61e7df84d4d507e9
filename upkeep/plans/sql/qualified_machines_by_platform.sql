-- The availability thresholds over typed events, per platform.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), p AS (
  SELECT platform_id, node_id, sum(CAST(trunc(end_s - start_s) AS BIGINT)) AS total,
         count(DISTINCT CAST(trunc(start_s / 86400) AS BIGINT)) AS days
  FROM ev WHERE event_type = 1 AND start_s IS NOT NULL AND end_s IS NOT NULL GROUP BY ALL
)
SELECT platform_id, count(*) AS machines,
       count(*) FILTER (WHERE days >= 300 AND total / days >= 3600) AS qualified,
       count(*) FILTER (WHERE NOT (days >= 300 AND total / days >= 3600)) AS rejected
FROM p GROUP BY platform_id
