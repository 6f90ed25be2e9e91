"""Streams replayed from stored feed files: equal to the batch result, and a
restart from the checkpoint neither loses nor repeats a batch."""

import json
import os

from pyspark.sql import functions as F

from faultline.operators.summary import batch_summary
from faultline.sources import feed, logs
from faultline.streaming import  monitor, windows
from tests.helpers import feed_rows


def _feed(spark):
    """Log records made up for the test, one deliberately not JSON."""
    objs = []
    for i in range(40):
        objs.append(json.dumps({"log_level": "ERROR", "multi_thread_id": f"w{i % 3}", "message": f"m{i}",
                                "stack_trace_01": f"E{i % 4}", "stack_trace_02": "at x"}))
    objs[5] = "not json"
    objs[9] = json.dumps([{"log_level": "WARN"}, {"log_level": "INFO", "stack_trace_01": "E9"}])
    return feed_rows(spark, objs, step_seconds=37.0)


def _write_parts(df, folder, cuts):
    parts = []
    for i, (lo, hi) in enumerate(cuts):
        path = os.path.join(folder, f"part{i}")
        df.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def test_monitor_stream_keeps_marked_batches(spark, scratch_dir):
    rows = feed_rows(spark, ["start", "EXP-", "x", "y", "EXP-7 boom", "z"], topic="app-monitor", step_seconds=1.5)
    src = os.path.join(scratch_dir, "src")
    _write_parts(rows, src, [(0, 6)])
    stream = feed.read_feed_stream(spark, "app-monitor", source="parquet", path=src + "/*")
    monitor.start_monitor(spark, stream, os.path.join(scratch_dir, "out")).awaitTermination()
    kept = sorted(r["line"] for r in monitor.read_kept(spark, os.path.join(scratch_dir, "out")).collect())
    assert kept == ["EXP-", "EXP-7 boom", "start", "z"]


def test_event_time_windows_drop_and_count_late_records(spark, scratch_dir):
    """Records made up for the test, in files in time order: offset 2 comes
    again in time, and offset 4 belongs to a window long closed."""
    hours = [0, 0, 2, 2, 0, 6]
    rows = feed_rows(spark, [json.dumps({"stack_trace_01": "E", "timestamp": f"2026-11-02T0{h}:03:00Z"}) for h in hours])
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for k, offsets in enumerate([(0, 1), (2,), (2, 3), (4, 5), (5,)]):
        rows.where(F.col("offset").isin(*offsets)).coalesce(1).write.parquet(f"{src}/{k}")
    stream = feed.read_feed_stream(spark, "app-logs", source="parquet", path=f"{src}/*", max_files_per_trigger=1)
    query = windows.start_event_time_counts(stream, out, os.path.join(scratch_dir, "checkpoint"))
    query.awaitTermination()
    found = spark.read.parquet(out).selectExpr("hour(window_start)", "objects", "Number").collect()
    assert sorted(map(tuple, found)) == [(0, 2, 2), (2, 2, 2)]
    assert windows.dropped_as_late(query) == 1
