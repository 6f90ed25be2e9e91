WITH d(detector) AS (VALUES ('triage'), ('outliers')),
sets AS (SELECT detector, message, list_sort(list_distinct(list_filter(batch_ids, lambda x: x IS NOT NULL))) AS bs
         FROM alert_outbox WHERE batch_ids IS NOT NULL),
ids AS (SELECT detector, message, bs, unnest(bs) AS batch_id FROM sets),
consumed AS (SELECT DISTINCT detector, batch_id FROM ids),
store AS (SELECT DISTINCT batch_id FROM failure_summaries)
SELECT d.detector,
  (SELECT count(*) FROM consumed c WHERE c.detector = d.detector) AS consumed,
  (SELECT count(*) FROM (SELECT batch_id FROM (SELECT DISTINCT batch_id, message, bs FROM ids WHERE ids.detector = d.detector) GROUP BY batch_id HAVING count(*) >= 2)) AS multiply_consumed,
  (SELECT count(*) FROM store s WHERE s.batch_id NOT IN (SELECT batch_id FROM consumed c WHERE c.detector = d.detector)) AS never_consumed,
  (SELECT count(*) FROM alert_outbox o WHERE o.detector = d.detector AND o.batch_ids IS NULL) AS null_batch_rows,
  (SELECT count(*) FROM consumed c WHERE c.detector = d.detector AND c.batch_id NOT IN (SELECT batch_id FROM store)) AS unknown_ids
FROM d
