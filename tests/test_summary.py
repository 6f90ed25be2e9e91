"""Signature summaries, frequent / rare split and the cluster budget."""

import json

from faultline.operators import summary as ops
from faultline.sources import logs
from tests.helpers import feed_rows, summary_rows


def _objs(spark, objs, step=1.0):
    return logs.log_objects(feed_rows(spark, [json.dumps(o) for o in objs], step_seconds=step))


def test_same_signature_keeps_earliest_message(spark):
    base = {"log_level": "ERROR", "multi_thread_id": "w1", "stack_trace_01": "E", "stack_trace_02": "at x"}
    objs = [dict(base, message=m) for m in ["first", "second", "third"]]
    rows = ops.summarize(_objs(spark, objs), records=True).collect()
    assert len(rows) == 1 and rows[0]["Number"] == 3 and rows[0]["records"] == 3 and rows[0]["message"] == "first"


def test_same_trace_on_two_threads_gives_two_rows(spark):
    objs = [{"log_level": "ERROR", "multi_thread_id": t, "stack_trace_01": "E"} for t in ["a", "b"]]
    assert ops.summarize(_objs(spark, objs)).count() == 2


def test_groups_without_exception_line_count_zero(spark):
    objs = [{"log_level": "INFO", "multi_thread_id": "w", "stack_trace_02": "at x"}] * 5
    rows = ops.summarize(_objs(spark, objs), records=True).collect()
    assert [(r["records"], r["Number"]) for r in rows] == [(5, 0)]


def test_batches_are_aligned_to_the_epoch(spark):
    objs = [{"log_level": "ERROR", "stack_trace_01": "E"}] * 3
    # 100 s apart from 00:00:00: offsets at 0 s, 100 s, 200 s fall in batches 0, 0 and 1 of the day.
    out = ops.batch_summary(_objs(spark, objs, step=100.0), 120).orderBy("batch_id").collect()
    assert [r["Number"] for r in out] == [2, 1]
    assert out[0]["date_time"] == "2026-11-02 00:00:00.000"
    assert out[1]["date_time"] == "2026-11-02 00:02:00.000"


def test_counts_are_per_batch_never_summed(spark):
    rows = [{"batch_id": b, "date_time": "x", "stack_trace_01": "E", "Number": 2} for b in (1, 1, 2, 2)]
    df = summary_rows(spark, rows)
    assert ops.frequent_failures(df).count() == 0
    assert ops.rare_failures(df).count() == 4


def test_cluster_budget_examples(spark):
    for n_frequent, k in [(0, 0), (3, 1), (4, 2), (5, 2), (6, 3)]:
        rows = [{"batch_id": i, "Number": 5} for i in range(n_frequent)] + [{"batch_id": 99, "Number": 1}]
        got = ops.cluster_budget(summary_rows(spark, rows)).first()
        assert (got["n_frequent"], got["k"], got["clusters"]) == (n_frequent, k, k > 1)
