-- Per service: runs of failures of which neighbours are at most 300 seconds apart.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_feed
), j AS (
  SELECT "timestamp", decode(key) AS service, decode(value) AS text,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN json_type(decode(value)::JSON) END AS jt
  FROM rec
), arrays AS (
  SELECT * FROM j WHERE jt = 'ARRAY'
), objs AS (
  SELECT "timestamp", service, text::JSON AS o FROM j WHERE jt = 'OBJECT'
  UNION ALL
  SELECT "timestamp", service, u.e AS o
  FROM arrays, unnest(CAST(arrays.text::JSON AS JSON[])) AS u(e)
  WHERE json_type(u.e) = 'OBJECT'
), failures AS (
  SELECT "timestamp", service,
    json_extract_string(o, '$.multi_thread_id') AS multi_thread_id,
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
  FROM objs WHERE json_extract_string(o, '$.stack_trace_01') IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 300 SECOND THEN 0 ELSE 1 END AS begins
  FROM failures WINDOW w AS (PARTITION BY service ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY service ORDER BY "timestamp") AS incident FROM marked
)
SELECT service, min("timestamp") AS incident_start, max("timestamp") AS incident_end, count(*) AS failures,
       count(DISTINCT ROW(stack_trace_01, stack_trace_02, stack_trace_03, stack_trace_04, stack_trace_05, stack_trace_06, stack_trace_07, stack_trace_08, stack_trace_09, stack_trace_10, stack_trace_11, stack_trace_12, stack_trace_13)) AS traces,
       count(DISTINCT multi_thread_id) AS threads
FROM numbered GROUP BY service, incident
