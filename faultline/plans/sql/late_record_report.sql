-- Objects arriving more than ten minutes after their event time.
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
    json_extract_string(o, '$.log_level') AS log_level, json_extract_string(o, '$.timestamp') AS ev, json_type(o, '$.timestamp') AS ev_kind
  FROM objs
), t AS (
  SELECT *, CASE
      WHEN ev_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN epoch_us(make_timestamp(CAST(CAST(ev AS DOUBLE) AS BIGINT) * 1000))
      WHEN ev_kind = 'VARCHAR' AND regexp_full_match(ev, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})')
        THEN epoch_us(CAST(ev AS TIMESTAMPTZ)) END AS ev_us
  FROM lo
)
SELECT topic, "partition", "offset", position, make_timestamp(ev_us) AS event_time,
       (epoch_us("timestamp") - ev_us) / 1000000.0 AS lag_seconds, log_level
FROM t WHERE ev_us IS NOT NULL AND (epoch_us("timestamp") - ev_us) / 1000000.0 > 600
