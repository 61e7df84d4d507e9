-- Total uptime per numeric machine id: split at single whitespace characters,
-- up lines only, durations trunc(end) - trunc(start).
WITH f AS (
  SELECT string_split_regex(regexp_replace(value, '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]') AS t
  FROM trace_lines
)
SELECT CAST(t[2] AS BIGINT) AS machine_id,
       CAST(SUM(CAST(trunc(CAST(t[5] AS DOUBLE)) AS BIGINT)
              - CAST(trunc(CAST(t[4] AS DOUBLE)) AS BIGINT)) AS BIGINT) AS total_uptime_s
FROM f
WHERE len(t) >= 5 AND NOT starts_with(t[1], '#') AND t[3] = '1'
GROUP BY 1
