WITH b AS (SELECT batch_id, min(strptime(date_time, '%Y-%m-%d %H:%M:%S.%g')) AS batch_time FROM failure_summaries GROUP BY 1),
l AS (SELECT detector, batch_id, min(sent_at) AS first_sent_at
      FROM (SELECT detector, sent_at, unnest(batch_ids) AS batch_id FROM alert_outbox WHERE batch_ids IS NOT NULL)
      WHERE batch_id IS NOT NULL GROUP BY 1, 2)
SELECT l.detector, l.batch_id, l.first_sent_at, (epoch_us(l.first_sent_at) - epoch_us(b.batch_time)) / 1000000.0 AS latency_seconds
FROM l JOIN b USING (batch_id)
