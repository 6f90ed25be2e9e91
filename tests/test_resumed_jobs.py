"""Jobs that go on where an earlier run stopped neither lose nor repeat anything."""

import json
import os

from pyspark.sql import functions as F

from faultline.operators import archive
from faultline.schema import SUMMARY_SCHEMA
from faultline.sources import feed
from faultline.streaming import groups, muting
from tests.helpers import T0, feed_rows, frames, same_rows, summary_rows

COMMITS = "commit_id long, group_id string, topic string, partition int, next_offset long, committed_at timestamp_ntz"


def test_groups_resume_at_their_latest_commit(spark, scratch_dir):
    """Lines made up for the test, two a batch, read in two runs that part a batch."""
    rows = feed_rows(spark, ["a", "EXP-1", "b", "c", "d", "EXP-2", None, "f"], topic="app-monitor")
    commits = spark.createDataFrame(
        [(1, "late", "app-monitor", 0, 7, T0), (2, "late", "app-monitor", 0, 5, T0), (3, "new", "app-monitor", 9, 4, T0),
         (4, "other", "elsewhere", 0, 0, T0), (5, "past", "app-monitor", 0, 2, T0)], COMMITS)
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")

    def run(root, table):
        stream = feed.read_feed_stream(spark, "app-monitor", source="parquet", path=f"{source}/*")
        groups.start_group_replay(spark, stream, table, root).awaitTermination()
        return sorted((r["group_id"], r["offset"]) for r in groups.read_group_lines(spark, root).collect())

    rows.where("offset < 5").coalesce(1).write.parquet(f"{source}/0")
    assert run(out, commits) == [("new", 0), ("new", 1)]
    rows.where("offset >= 5 OR offset = 1").coalesce(1).write.parquet(f"{source}/1")
    kept = [("late", 5), ("new", 0), ("new", 1), ("new", 4), ("new", 5), ("past", 4), ("past", 5)]
    assert run(out, commits.limit(0)) == kept  # a restart keeps the positions it began with
    text = spark.read.schema("value string, group_id string, batch_id long").text(f"{out}/lines")
    assert sorted(r["value"] for r in text.where("group_id = 'new'").collect()) == ["EXP-1", "EXP-2", "a", "d"]

    ends = groups.new_positions(spark, out)
    assert {r["next_offset"] for r in ends.where("partition = 0 AND topic = 'app-monitor'").collect()} >= {8}
    later = ends.select(F.lit(9).cast("long").alias("commit_id"), "group_id", "topic", "partition", "next_offset", F.lit(T0).cast("timestamp_ntz").alias("committed_at"))
    assert run(os.path.join(scratch_dir, "again"), later) == []


def test_alerts_do_not_depend_on_reading_order(spark, scratch_dir):
    """Failures made up for the test: three a batch in batches 0, 1, 29, 30, 59 and 61, two in batch 31."""
    batches = [b for b in (0, 1, 29, 30, 59, 61) for _ in range(3)] + [31, 31]
    rows = feed_rows(spark, [json.dumps({"stack_trace_01": "E"})] * len(batches)).withColumn(
        "timestamp", F.timestamp_add("SECOND", F.element_at(F.lit([120 * b for b in batches]), (F.col("offset") + 1).cast("int")), F.lit(T0).cast("timestamp_ntz")))
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    for k, part in enumerate([2, 0, 1]):  # each part comes with some records delivered before
        rows.where(F.pmod("offset", F.lit(3)) == part).unionByName(rows.where(f"offset < {3 * k}")).coalesce(1).write.parquet(f"{source}/{k}")
        stream = feed.read_feed_stream(spark, "app-logs", source="parquet", path=f"{source}/*")
        muting.start_alerts(stream, out).awaitTermination()
    found = muting.read_alerts(spark, out).orderBy("batch_id").collect()
    first = found[0]["batch_id"]
    assert [(r["batch_id"] - first, r["Number"], r["muted_batches"], r["muted_number"]) for r in found] == [(0, 3, 2, 6), (30, 3, 1, 3), (61, 3, 0, 0)]


def test_archive_takes_each_closed_batch_once(spark, scratch_dir):
    """Summaries made up for the test; batch 2 is closed only in the second run."""
    row = lambda batch, n, message: {"batch_id": batch, "date_time": f"2026-11-02 00:0{batch}:00.000", "message": message, "Number": n, **frames("E")}
    store = summary_rows(spark, [row(1, 3, None), row(1, 3, None), row(2, 1, "b"), row(3, 5, "c")])
    sent = lambda *pairs: spark.createDataFrame([(d, b) for d, b in pairs], "detector string, batch_ids array<bigint>")
    begun = sent(("triage", [1, 2, None]), ("outliers", [1]), ("outliers", None), ("test", [3]), ("triage", [3]))
    path = lambda name: os.path.join(scratch_dir, name)

    def run(summary, outbox, target):
        archive.archive_summaries(spark, summary, outbox, path("archive"), path(target))
        kept = spark.read.schema(SUMMARY_SCHEMA).parquet(path(target))
        return kept, [tuple(r)[-4:] for r in archive.read_archive(spark, path("archive")).collect()]

    kept, rows = run(store, begun, "a")
    assert rows == [(1, 1, 3, None)] and same_rows(kept.collect(), store.where("batch_id > 1").collect())
    done = begun.unionByName(sent(("outliers", [2])))
    for target, source in (("b", kept), ("c", store)):  # the old table again adds nothing
        left, rows = run(source, done, target)
        assert rows == [(2, 1, 4, None)] and [r["batch_id"] for r in left.collect()] == [3]
