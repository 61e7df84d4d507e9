-- Step function of the number of machines up at once.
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
), s AS (
  SELECT merged_start_s AS t, 1 AS d FROM m WHERE merged_end_s > merged_start_s
  UNION ALL
  SELECT merged_end_s AS t, -1 AS d FROM m WHERE merged_end_s > merged_start_s
), n AS (SELECT t, sum(d) AS net FROM s GROUP BY t HAVING sum(d) <> 0)
SELECT t AS at_s, CAST(sum(net) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS BIGINT) AS machines_up FROM n
