WITH lines AS (
  SELECT floor(epoch_us("timestamp") / 2000000)::BIGINT AS batch_id, topic, "partition", "offset", decode(value) AS line
  FROM monitor_feed WHERE value IS NOT NULL
)
SELECT batch_id, line FROM lines WHERE batch_id IN (SELECT batch_id FROM lines WHERE contains(line, 'EXP-'))
