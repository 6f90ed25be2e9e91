-- Class and hour pairs above the mean plus three deviations of the 168 hours before.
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
), hourly AS (
  SELECT regexp_replace(split_part(stack_trace_01, ':', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS exception_class, epoch_us("timestamp") // 3600000000 AS h, count(*) AS n
  FROM lo WHERE stack_trace_01 IS NOT NULL GROUP BY 1, 2
), judged AS (
  SELECT a.exception_class, a.h, a.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS ss
  FROM hourly a LEFT JOIN hourly b ON a.exception_class = b.exception_class AND b.h BETWEEN a.h - 168 AND a.h - 1
  GROUP BY ALL
)
SELECT exception_class, make_timestamp(h * 3600000000) AS hour, n AS objects,
       s / 168 AS baseline_mean, sqrt(168 * ss - s * s) / 168 AS baseline_stddev
FROM judged
WHERE n >= 3 AND n > s / 168 + 3 * sqrt(168 * ss - s * s) / 168
  AND h >= (SELECT min(epoch_us("timestamp")) // 3600000000 FROM log_feed) + 168
