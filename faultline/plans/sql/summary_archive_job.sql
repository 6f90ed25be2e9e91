-- Summaries of batches that both detectors have alerted on, by day and signature.
WITH used AS (
  SELECT DISTINCT detector, unnest(batch_ids) AS batch_id FROM alert_outbox WHERE detector IN ('triage', 'outliers')
), closed AS (
  SELECT batch_id FROM used GROUP BY batch_id HAVING count(*) = 2
), rows AS (
  SELECT DISTINCT * FROM failure_summaries WHERE batch_id IN (SELECT batch_id FROM closed WHERE batch_id IS NOT NULL)
)
SELECT left(date_time, 10) AS day, log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13, count(DISTINCT batch_id) AS batches,
       count(DISTINCT batch_id) FILTER ("Number" >= 3) AS frequent_batches, sum("Number")::BIGINT AS "Number",
       list(message ORDER BY date_time, batch_id, message NULLS LAST)[1] AS message
FROM rows GROUP BY day, log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13
