WITH d AS (SELECT DISTINCT * FROM failure_summaries)
SELECT CAST(substr(date_time, 1, 10) AS DATE) AS day, count(DISTINCT batch_id) AS batches,
       count(*) FILTER (WHERE "Number" >= 3) AS frequent, count(*) FILTER (WHERE "Number" IN (1, 2)) AS rare,
       count(*) FILTER (WHERE "Number" = 0) AS zero,
       (count(*) FILTER (WHERE "Number" IN (1, 2)) + count(*) FILTER (WHERE "Number" = 0)) / count(*) AS rare_share
FROM d GROUP BY 1
