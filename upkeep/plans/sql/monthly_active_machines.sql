-- Distinct machines and up intervals per platform and UTC start month.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
)
SELECT platform_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(start_s / 86400) AS INTEGER)) AS DATE) AS month,
       count(DISTINCT node_id) AS machines, count(*) AS intervals
FROM ev WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s GROUP BY ALL
