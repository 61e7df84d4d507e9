-- Interval lengths in powers-of-two bins per platform and event type.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), d AS (
  SELECT platform_id, event_type, end_s - start_s AS d FROM ev
  WHERE event_type IS NOT NULL AND end_s IS NOT NULL AND end_s >= start_s
), b AS (
  SELECT *, CASE WHEN d >= 1 THEN CAST(floor(log2(d)) AS INTEGER) ELSE 0 END AS g FROM d
), f AS (
  SELECT *, CASE WHEN d < 1 THEN 0 WHEN pow(2.0, g + 1) <= d THEN g + 1 WHEN pow(2.0, g) > d THEN g - 1 ELSE g END AS bin FROM b
)
SELECT platform_id, event_type, CAST(bin AS INTEGER) AS bin, count(*) AS intervals, sum(d) AS total_s FROM f GROUP BY ALL
