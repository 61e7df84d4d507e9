-- Merged uptime per machine and UTC day, intervals split at midnight.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), iv AS (
  SELECT event_id, node_id, start_s, end_s FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
), o AS (
  SELECT *, max(end_s) OVER (PARTITION BY node_id ORDER BY start_s, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM iv
), g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY node_id ORDER BY start_s, event_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
), m AS (
  SELECT node_id, grp, min(start_s) AS merged_start_s, max(end_s) AS merged_end_s, count(*) AS pieces
  FROM g GROUP BY node_id, grp
), d AS (
  SELECT node_id, merged_start_s, merged_end_s,
         unnest(generate_series(CAST(floor(merged_start_s / 86400) AS BIGINT), CAST(floor(merged_end_s / 86400) AS BIGINT))) AS dn
  FROM m
), p AS (
  SELECT node_id, dn, least(merged_end_s, (dn + 1) * 86400.0) - greatest(merged_start_s, dn * 86400.0) AS len FROM d
)
SELECT node_id, CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day, sum(len) AS uptime_s
FROM p WHERE len > 0 GROUP BY node_id, dn
