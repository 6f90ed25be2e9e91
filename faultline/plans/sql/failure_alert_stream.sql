-- Alerts on frequent failures: the next one is at least 30 batches after the last.
WITH RECURSIVE rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_feed
), j AS (
  SELECT topic, "partition", "offset", "timestamp", key, decode(value) AS text,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN json_type(decode(value)::JSON) END AS jt
  FROM rec
), arrays AS (
  SELECT * FROM j WHERE jt = 'ARRAY'
), objs AS (
  SELECT topic, "partition", "offset", "timestamp", key, 0 AS position, text::JSON AS o FROM j WHERE jt = 'OBJECT'
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, CAST(u.i - 1 AS INTEGER) AS position, u.e AS o
  FROM arrays, unnest(CAST(arrays.text::JSON AS JSON[])) WITH ORDINALITY AS u(e, i)
  WHERE json_type(u.e) = 'OBJECT'
), lo AS (
  SELECT topic, "partition", "offset", "timestamp", key, position,
    json_extract_string(o, '$.log_level') AS log_level,
    json_extract_string(o, '$.multi_thread_id') AS multi_thread_id,
    json_extract_string(o, '$.message') AS message,
    json_extract_string(o, '$.stack_trace_01') AS stack_trace_01,
    json_extract_string(o, '$.stack_trace_02') AS stack_trace_02,
    json_extract_string(o, '$.stack_trace_03') AS stack_trace_03,
    json_extract_string(o, '$.stack_trace_04') AS stack_trace_04,
    json_extract_string(o, '$.stack_trace_05') AS stack_trace_05,
    json_extract_string(o, '$.stack_trace_06') AS stack_trace_06,
    json_extract_string(o, '$.stack_trace_07') AS stack_trace_07,
    json_extract_string(o, '$.stack_trace_08') AS stack_trace_08,
    json_extract_string(o, '$.stack_trace_09') AS stack_trace_09,
    json_extract_string(o, '$.stack_trace_10') AS stack_trace_10,
    json_extract_string(o, '$.stack_trace_11') AS stack_trace_11,
    json_extract_string(o, '$.stack_trace_12') AS stack_trace_12,
    json_extract_string(o, '$.stack_trace_13') AS stack_trace_13
  FROM objs
), frequent AS MATERIALIZED (
  SELECT log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13, epoch_us("timestamp") // 120000000 AS batch_id, count(*) AS "Number",
         md5(to_json(ROW(log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13))::VARCHAR) AS sig
  FROM lo WHERE stack_trace_01 IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
), alerts AS (
  SELECT sig, min(batch_id) AS alerted FROM frequent GROUP BY sig
  UNION ALL
  SELECT a.sig, min(f.batch_id) FROM alerts a JOIN frequent f ON f.sig = a.sig AND f.batch_id >= a.alerted + 30 GROUP BY a.sig
), dealt AS (
  SELECT f.sig, f.batch_id, f."Number", max(a.alerted) AS alerted FROM frequent f JOIN alerts a ON a.sig = f.sig AND a.alerted <= f.batch_id GROUP BY ALL
), muted AS (
  SELECT sig, alerted, count(*) - 1 AS muted_batches, sum("Number") AS total FROM dealt GROUP BY sig, alerted
)
SELECT log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13, batch_id, "Number", muted_batches, (total - "Number")::BIGINT AS muted_number
FROM muted m JOIN frequent f ON f.sig = m.sig AND f.batch_id = m.alerted
