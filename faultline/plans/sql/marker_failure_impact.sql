-- Per exception class: objects per batch with and without the experiment marker.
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
), obj AS (
  SELECT regexp_replace(split_part(stack_trace_01, ':', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS exception_class, epoch_us("timestamp") // 120000000 AS batch_id FROM lo
), marked AS (
  SELECT DISTINCT epoch_us("timestamp") // 120000000 AS batch_id FROM monitor_feed WHERE contains(decode(value), 'EXP-')
), n AS (
  SELECT count(DISTINCT batch_id) FILTER (batch_id IN (FROM marked)) AS m,
         count(DISTINCT batch_id) FILTER (batch_id NOT IN (FROM marked)) AS u FROM obj
), per AS (
  SELECT exception_class, count(*) FILTER (batch_id IN (FROM marked)) AS marked_objects,
         count(*) FILTER (batch_id NOT IN (FROM marked)) AS unmarked_objects
  FROM obj WHERE exception_class IS NOT NULL GROUP BY 1
)
SELECT exception_class, marked_objects, unmarked_objects, marked_objects / nullif(m, 0) AS marked_rate,
       unmarked_objects / nullif(u, 0) AS unmarked_rate,
       (marked_objects / nullif(m, 0)) / nullif(unmarked_objects / nullif(u, 0), 0) AS lift
FROM per, n
