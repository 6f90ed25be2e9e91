-- One row per delivery position.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp", "timestampType"
FROM log_feed
