WITH s AS (SELECT * FROM failure_summaries),
rep AS (SELECT coalesce(sum(c - 1), 0) AS n FROM (SELECT count(*) AS c FROM s GROUP BY batch_id, date_time, message, log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13, "Number")),
ms AS (SELECT coalesce(sum(c) FILTER (WHERE k > 1), 0) AS n FROM (SELECT batch_id, count(DISTINCT date_time) AS k, count(*) AS c FROM s GROUP BY batch_id))
SELECT * FROM (VALUES
  ('repeated_row', (SELECT n FROM rep)::BIGINT),
  ('multi_stamp_batch', (SELECT n FROM ms)::BIGINT),
  ('bad_date_time', (SELECT count(*) FROM s WHERE NOT coalesce(regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND try_strptime(date_time, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL, false))),
  ('frame_gap', (SELECT count(*) FROM s WHERE (stack_trace_01 IS NULL AND coalesce(stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_02 IS NULL AND coalesce(stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_03 IS NULL AND coalesce(stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_04 IS NULL AND coalesce(stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_05 IS NULL AND coalesce(stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_06 IS NULL AND coalesce(stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_07 IS NULL AND coalesce(stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_08 IS NULL AND coalesce(stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_09 IS NULL AND coalesce(stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_10 IS NULL AND coalesce(stack_trace_11, stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_11 IS NULL AND coalesce(stack_trace_12, stack_trace_13) IS NOT NULL) OR (stack_trace_12 IS NULL AND coalesce(stack_trace_13) IS NOT NULL))),
  ('count_without_exception', (SELECT count(*) FROM s WHERE "Number" > 0 AND stack_trace_01 IS NULL)),
  ('negative_number', (SELECT count(*) FROM s WHERE "Number" < 0))
) AS t("check", failing_rows)
