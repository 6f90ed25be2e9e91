-- Signature summaries per UTC day of broker time.
WITH rec AS (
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
)
SELECT strftime(date_trunc('day', "timestamp"), '%Y-%m-%d %H:%M:%S.%g') AS date_time, log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13,
       count(stack_trace_01) AS "Number", arg_min_null(message, struct_pack(t := "timestamp", tp := topic, pa := "partition", o := "offset", p := position)) AS message
FROM lo GROUP BY date_trunc('day', "timestamp"), log_level, multi_thread_id, stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13
