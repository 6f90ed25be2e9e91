-- Pairs of exception classes by the batches they share.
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
), seen AS (
  SELECT DISTINCT regexp_replace(split_part(stack_trace_01, ':', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS c,
         epoch_us("timestamp") // 120000000 AS batch_id FROM lo
), per AS (
  SELECT c, count(*) AS n FROM seen WHERE c IS NOT NULL GROUP BY c
), pairs AS (
  SELECT a.c AS class_a, b.c AS class_b, count(*) AS batches_both FROM seen a JOIN seen b USING (batch_id) WHERE a.c < b.c GROUP BY ALL
)
SELECT class_a, class_b, a.n AS batches_a, b.n AS batches_b, batches_both,
       batches_both * (SELECT count(DISTINCT batch_id) FROM seen) / (a.n * b.n) AS lift
FROM pairs JOIN per a ON a.c = class_a JOIN per b ON b.c = class_b
