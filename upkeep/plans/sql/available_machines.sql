-- Machines meeting 300 active days and 3600 seconds of uptime per active day.
WITH prof AS (
WITH f AS (
  SELECT string_split_regex(regexp_replace(value, '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]+') AS t
  FROM (SELECT value FROM trace_lines UNION ALL SELECT value FROM host_trace_lines)
), up AS (
  SELECT t[2] AS machine, t[4] AS s_txt, t[5] AS e_txt FROM f
  WHERE len(t) >= 5 AND NOT starts_with(t[1], '#') AND t[3] = '1'
), v AS (
  SELECT machine, TRY_CAST(s_txt AS DOUBLE) AS s, TRY_CAST(e_txt AS DOUBLE) AS e,
         regexp_full_match(s_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(e_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS pattern_ok
  FROM up
), w AS (
  SELECT machine, s, e,
         COALESCE(pattern_ok AND isfinite(s) AND isfinite(e) AND abs(s) < 9.2e18 AND abs(e) < 9.2e18, false) AS ok
  FROM v
), p AS (
  SELECT machine,
         CAST(COALESCE(SUM(CASE WHEN ok THEN CAST(trunc(e - s) AS BIGINT) END), 0) AS BIGINT) AS total_uptime_s,
         COUNT(DISTINCT CASE WHEN ok THEN CAST(trunc(s / 86400) AS BIGINT) END) AS active_days,
         MIN(CASE WHEN ok THEN CAST(trunc(s) AS BIGINT) END) AS first_start_s,
         GREATEST(COALESCE(MAX(CASE WHEN ok THEN CAST(trunc(e) AS BIGINT) END), 0), 0) AS last_end_s
  FROM w GROUP BY machine
)
SELECT machine, total_uptime_s, active_days, first_start_s, last_end_s,
       CASE WHEN active_days > 0 THEN total_uptime_s / active_days ELSE 0.0 END AS avg_s_per_day
FROM p
)
SELECT machine, avg_s_per_day / 3600 AS avg_hours_per_day, active_days, first_start_s, last_end_s
FROM prof WHERE active_days >= 300 AND avg_s_per_day >= 3600
