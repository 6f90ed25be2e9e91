WITH lines AS (
  SELECT floor(epoch_us("timestamp") / 2000000)::BIGINT AS batch_id, topic, "partition", "offset", decode(value) AS line
  FROM monitor_feed WHERE value IS NOT NULL
)
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE contains(line, 'EXP-')) AS contains_marker,
       count(*) FILTER (WHERE line = 'EXP-') AS equals_marker,
       count(*) FILTER (WHERE contains(line, 'EXP-')) > 0 AS marked_contains,
       count(*) FILTER (WHERE line = 'EXP-') > 0 AS marked_equals
FROM lines GROUP BY batch_id
