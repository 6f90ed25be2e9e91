SELECT a.alert_id AS first_alert_id, b.alert_id AS repeat_alert_id, a.detector, a.endpoint,
       (epoch_us(b.sent_at) - epoch_us(a.sent_at)) / 1000000.0 AS gap_seconds
FROM alert_outbox a JOIN alert_outbox b
  ON a.alert_id < b.alert_id AND a.detector = b.detector AND a.protocol = b.protocol AND a.endpoint = b.endpoint
 AND a.message = b.message AND a.n_items = b.n_items AND a.batch_ids IS NOT DISTINCT FROM b.batch_ids
WHERE abs(epoch_us(b.sent_at) - epoch_us(a.sent_at)) <= 60000000
