-- Deduplicated events with the last recognized correction per event applied.
WITH ev AS (
  SELECT event_id, node_id, event_type, start_s, end_s, end_reason FROM node_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
), c AS (
  SELECT *, lower(regexp_replace(action, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g')) AS act
  FROM event_corrections
), l AS (
  SELECT * FROM c WHERE act IN ('update', 'delete', 'insert')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT COALESCE(ev.event_id, l.event_id) AS event_id,
       CASE WHEN l.act IS NOT NULL THEN l.node_id ELSE ev.node_id END AS node_id,
       CASE WHEN l.act IS NOT NULL THEN l.event_type ELSE ev.event_type END AS event_type,
       CASE WHEN l.act IS NOT NULL THEN l.start_s ELSE ev.start_s END AS start_s,
       CASE WHEN l.act IS NOT NULL THEN l.end_s ELSE ev.end_s END AS end_s,
       CASE WHEN l.act IS NOT NULL THEN l.end_reason ELSE ev.end_reason END AS end_reason,
       l.act IS NOT NULL AS corrected
FROM ev FULL OUTER JOIN l ON ev.event_id = l.event_id
WHERE l.act IS NULL OR l.act <> 'delete'
