-- Per stored batch: row counts by class and first alert times per detector.
WITH d AS (SELECT DISTINCT * FROM failure_summaries),
r AS (SELECT batch_id, count(*) AS "rows", count(*) FILTER (WHERE "Number" >= 3) AS frequent,
             count(*) FILTER (WHERE "Number" < 3) AS rare FROM d GROUP BY batch_id),
l AS (SELECT batch_id, min(sent_at) FILTER (WHERE detector = 'triage') AS triage_first_sent_at,
             min(sent_at) FILTER (WHERE detector = 'outliers') AS outliers_first_sent_at
      FROM (SELECT detector, sent_at, unnest(batch_ids) AS batch_id FROM alert_outbox WHERE batch_ids IS NOT NULL)
      WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT r.batch_id, r."rows", r.frequent, r.rare, l.triage_first_sent_at IS NOT NULL AS triaged,
       l.outliers_first_sent_at IS NOT NULL AS outlier_checked, l.triage_first_sent_at, l.outliers_first_sent_at
FROM r LEFT JOIN l USING (batch_id)
