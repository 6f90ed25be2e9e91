SELECT topic, "partition", "offset", "timestamp", decode(value) AS payload FROM log_feed
WHERE topic IN ('app-logs', 'app-logs-batch')
