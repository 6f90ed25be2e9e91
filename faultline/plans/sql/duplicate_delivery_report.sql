-- Replayed deliveries and producer retries per topic partition.
WITH pos AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp" FROM log_feed
), flagged AS (
  SELECT a.topic, a."partition", a."offset",
         (b."offset" IS NOT NULL AND a.key IS NOT DISTINCT FROM b.key AND a.value IS NOT DISTINCT FROM b.value
          AND epoch_us(a."timestamp") - epoch_us(b."timestamp") <= 3000000) AS retry
  FROM pos a LEFT JOIN pos b ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" = a."offset" - 1
), per AS (
  SELECT topic, "partition", count(*) AS positions, count(*) FILTER (WHERE retry) AS retries,
         min("offset") AS min_offset, max("offset") AS max_offset FROM flagged GROUP BY ALL
), tot AS (
  SELECT topic, "partition", count(*) AS records FROM log_feed GROUP BY ALL
)
SELECT topic, "partition", records, positions, records - positions AS replayed, retries, min_offset, max_offset
FROM tot JOIN per USING (topic, "partition")
