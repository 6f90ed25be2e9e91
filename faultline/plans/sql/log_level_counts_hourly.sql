-- Objects per UTC hour and level as written.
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
    json_extract_string(o, '$.stack_trace_01') AS stack_trace_01
  FROM objs
)
SELECT date_trunc('hour', "timestamp") AS hour, log_level, count(*) AS objects, count(stack_trace_01) AS with_trace
FROM lo GROUP BY 1, 2
