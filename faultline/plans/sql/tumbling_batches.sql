-- The feed cut into 120 s broker-time batches.
SELECT floor(epoch_us("timestamp") / 120000000)::BIGINT AS batch_id,
       make_timestamp(floor(epoch_us("timestamp") / 120000000)::BIGINT * 120000000) AS batch_start,
       count(*) AS records, count(DISTINCT (topic, "partition", "offset")) AS distinct_positions,
       min("timestamp") AS first_offset_time, max("timestamp") AS last_offset_time
FROM log_feed GROUP BY 1, 2
