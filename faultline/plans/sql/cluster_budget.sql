-- The triage cluster budget over distinct rows.
WITH d AS (SELECT DISTINCT * FROM failure_summaries), c AS (
  SELECT count(*) FILTER (WHERE "Number" >= 3) AS n_frequent, count(*) FILTER (WHERE "Number" <= 2) AS n_rare FROM d
)
SELECT n_frequent, n_rare, n_frequent // 2 AS k, (n_frequent // 2 > 1 AND n_rare > 0) AS clusters FROM c
