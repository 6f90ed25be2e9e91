-- Per producing service and hour: records, objects, error objects and error share.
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
    json_extract_string(o, '$.log_level') AS log_level
  FROM objs
), per_obj AS (
  SELECT decode(key) AS service, date_trunc('hour', "timestamp") AS hour, count(*) AS objects,
         count(*) FILTER (WHERE upper(regexp_replace(log_level, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) IN ('ERROR', 'FATAL')) AS error_objects
  FROM lo GROUP BY 1, 2
), per_rec AS (
  SELECT decode(key) AS service, date_trunc('hour', "timestamp") AS hour, count(*) AS records FROM rec GROUP BY 1, 2
)
SELECT r.service, r.hour, r.records, coalesce(o.objects, 0) AS objects, coalesce(o.error_objects, 0) AS error_objects,
       CASE WHEN coalesce(o.objects, 0) > 0 THEN o.error_objects / o.objects END AS error_share
FROM per_rec r LEFT JOIN per_obj o ON r.service IS NOT DISTINCT FROM o.service AND r.hour = o.hour
