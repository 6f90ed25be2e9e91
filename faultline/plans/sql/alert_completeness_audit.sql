-- Per triage digest: the frequent failures of its batches that its body does not name.
WITH sent AS (
  SELECT alert_id, n_items, message, list_sort(list_distinct(batch_ids)) AS b FROM alert_outbox WHERE detector = 'triage' AND batch_ids IS NOT NULL
), digests AS (
  SELECT min(alert_id) AS first_alert_id, arg_min(n_items, alert_id) AS stated_items, message, b FROM sent GROUP BY message, b
), frequent AS (
  SELECT DISTINCT * FROM failure_summaries WHERE "Number" >= 3
), held AS (
  SELECT first_alert_id, stack_trace_01, coalesce(contains(d.message, stack_trace_01), false) AS named
  FROM digests d JOIN frequent f ON list_contains(d.b, f.batch_id)
), found AS (
  SELECT first_alert_id, count(*) AS n, count(*) FILTER (NOT named) AS u,
         list_sort(list(DISTINCT stack_trace_01) FILTER (NOT named AND stack_trace_01 IS NOT NULL)) AS e
  FROM held GROUP BY first_alert_id
)
SELECT first_alert_id, stated_items,
       ((length(message) - length(replace(message, chr(13) || chr(13) || '[', ''))) // 3)::BIGINT AS listed_items,
       coalesce(n, 0) AS frequent_failures, coalesce(u, 0) AS unnamed_failures, coalesce(e, []) AS unnamed_exceptions
FROM digests LEFT JOIN found USING (first_alert_id)
