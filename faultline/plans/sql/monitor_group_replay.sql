-- Per consumer group: the lines it has not read yet of the batches that one of them marks.
WITH lines AS (
  SELECT floor(epoch_us("timestamp") / 2000000)::BIGINT AS batch_id, topic, "partition", "offset", decode(value) AS line
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM monitor_feed) WHERE value IS NOT NULL
), positions AS (
  SELECT DISTINCT ON (group_id, topic, "partition") group_id, topic, "partition", next_offset
  FROM consumer_commits ORDER BY group_id, topic, "partition", committed_at DESC, commit_id DESC
), unread AS (
  SELECT g.group_id, l.* FROM (SELECT DISTINCT group_id, topic FROM consumer_commits) g JOIN lines l USING (topic)
  LEFT JOIN positions p ON p.group_id = g.group_id AND p.topic = l.topic AND p."partition" = l."partition"
  WHERE l."offset" >= coalesce(p.next_offset, l."offset")
)
SELECT group_id, batch_id, topic, "partition", "offset", line FROM unread u
WHERE EXISTS (SELECT 1 FROM unread m WHERE m.group_id = u.group_id AND m.batch_id = u.batch_id AND contains(m.line, 'EXP-'))
