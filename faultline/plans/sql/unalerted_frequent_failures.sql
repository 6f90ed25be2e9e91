-- Distinct frequent rows in batches no triage alert consumed.
WITH used AS (
  SELECT DISTINCT unnest(batch_ids) AS batch_id FROM alert_outbox WHERE detector = 'triage' AND batch_ids IS NOT NULL
), d AS (SELECT DISTINCT * FROM failure_summaries)
SELECT batch_id, date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02, "Number"
FROM d WHERE "Number" >= 3 AND batch_id NOT IN (SELECT batch_id FROM used WHERE batch_id IS NOT NULL)
