-- Per digest: recipients reached, active ones missed, and inactive ones.
WITH sent AS (
  SELECT *, list_sort(list_distinct(batch_ids)) AS b,
         protocol || ':' || lower(regexp_replace(endpoint, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS r
  FROM alert_outbox
), digests AS (
  SELECT min(alert_id) AS first_alert_id, detector, message, b AS batch_ids, min(sent_at) AS first_sent_at,
         count(*) AS deliveries, coalesce(list_sort(list(DISTINCT r) FILTER (r IS NOT NULL)), []) AS reached
  FROM sent GROUP BY detector, message, b
), known AS (
  SELECT detector, protocol || ':' || lower(regexp_replace(endpoint, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS r,
         min(added_at) FILTER (active) AS since, coalesce(bool_or(active), false) AS active
  FROM alert_targets GROUP BY 1, 2
)
SELECT d.*,
       coalesce((SELECT list(r ORDER BY r) FROM known k WHERE k.detector = d.detector AND r IS NOT NULL
                 AND since <= d.first_sent_at AND NOT list_contains(d.reached, r)), []) AS missed,
       coalesce((SELECT list(r ORDER BY r) FROM known k WHERE k.detector = d.detector AND r IS NOT NULL AND NOT active), []) AS inactive
FROM digests d
