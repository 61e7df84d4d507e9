-- Exact availability percentiles per platform: the ceil(q n)-th smallest value.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), iv AS (
  SELECT event_id, platform_id, node_id, start_s, end_s FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
), o AS (
  SELECT *, max(end_s) OVER (PARTITION BY platform_id, node_id ORDER BY start_s, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM iv
), g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY platform_id, node_id ORDER BY start_s, event_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
), m AS (
  SELECT platform_id, node_id, grp, min(start_s) AS ms, max(end_s) AS me FROM g GROUP BY ALL
), a AS (
  SELECT platform_id, node_id, sum(me - ms) / (max(me) - min(ms)) AS av FROM m
  GROUP BY ALL HAVING max(me) - min(ms) <> 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY platform_id ORDER BY av, node_id) AS pos,
         count(*) OVER (PARTITION BY platform_id) AS n FROM a
)
SELECT platform_id, max(n) AS machines,
       max(CASE WHEN pos = greatest((n * 1 + 9) // 10, 1) THEN av END) AS p10,
       max(CASE WHEN pos = greatest((n * 5 + 9) // 10, 1) THEN av END) AS p50,
       max(CASE WHEN pos = greatest((n * 9 + 9) // 10, 1) THEN av END) AS p90
FROM r GROUP BY platform_id
