-- Valid up intervals of both trace tables with both duration rules.
WITH f AS (
  SELECT src, trace_file, line_no,
         string_split_regex(regexp_replace(value, '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]+') AS t
  FROM (SELECT 'trace_lines' AS src, * FROM trace_lines UNION ALL SELECT 'host_trace_lines', * FROM host_trace_lines)
), up AS (
  SELECT src, trace_file, line_no, t[2] AS machine, t[4] AS s_txt, t[5] AS e_txt FROM f
  WHERE len(t) >= 5 AND NOT starts_with(t[1], '#') AND t[3] = '1'
), v AS (
  SELECT *, TRY_CAST(s_txt AS DOUBLE) AS s, TRY_CAST(e_txt AS DOUBLE) AS e FROM up
  WHERE regexp_full_match(s_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT src AS source_table, trace_file, line_no, machine, s AS start_s, e AS end_s,
       CAST(trunc(e) AS BIGINT) - CAST(trunc(s) AS BIGINT) AS duration_endpoints_s,
       CAST(trunc(e - s) AS BIGINT) AS duration_difference_s,
       CAST(trunc(s / 86400) AS BIGINT) AS start_day
FROM v WHERE isfinite(s) AND isfinite(e)
