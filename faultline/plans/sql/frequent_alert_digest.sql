-- The digest body for every distinct frequent row, by batch then text.
WITH d AS (SELECT DISTINCT * FROM failure_summaries), items AS (
  SELECT batch_id, concat_ws(' ', date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02) AS text FROM d WHERE "Number" >= 3
), n AS (SELECT count(*) AS n_items FROM items)
SELECT n.n_items,
  'faultline triage' || chr(13) || 'This alert has ' || CAST(n.n_items AS VARCHAR) || ' items.' || chr(13) ||
  'Frequent failures by batch, then one typical rare failure of each kind.' ||
  coalesce((SELECT string_agg(chr(13) || chr(13) || '[' || text || ']', '' ORDER BY batch_id, text) FROM items), '') AS body
FROM n
