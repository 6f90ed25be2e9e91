WITH d AS (SELECT DISTINCT * FROM failure_summaries)
SELECT log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13, count(DISTINCT batch_id) AS batches, sum("Number")::BIGINT AS total_number,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT batch_id) FILTER (WHERE "Number" >= 3) AS frequent_batches,
       min_by(date_time, (batch_id, date_time)) AS first_seen
FROM d GROUP BY log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13
