-- Kaplan-Meier estimate of up-interval lengths per platform; open intervals are censored at the trace's end.
WITH ev AS (
  SELECT * FROM node_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), spans AS (
  SELECT platform_id, CAST(trunc(end_s - start_s) AS BIGINT) AS length_s, 1 AS ended FROM ev
  WHERE event_type = 1 AND end_s IS NOT NULL AND end_s >= start_s
  UNION ALL
  SELECT platform_id, CAST(trunc(epoch(trace_ended_at) - start_s) AS BIGINT), 0 FROM ev JOIN platforms USING (platform_id)
  WHERE event_type = 1 AND end_s IS NULL AND start_s <= epoch(trace_ended_at)
), lengths AS (
  SELECT platform_id, length_s, CAST(sum(ended) AS BIGINT) AS ended, count(*) AS n FROM spans GROUP BY ALL
), risk AS (
  SELECT platform_id, length_s, ended, CAST(sum(n) OVER (PARTITION BY platform_id ORDER BY length_s DESC) AS BIGINT) AS at_risk FROM lengths
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY platform_id ORDER BY length_s) AS survival FROM risk WHERE ended > 0
