"""Validation counts and event-time parsing on hand-built records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from faultline.operators import feed_reports as fr
from faultline.sources import logs
from tests.helpers import feed_rows

# Records made up for the test, several deliberately malformed.
RECORDS = [
    json.dumps({"log_level": " error ", "multi_thread_id": 12, "stack_trace_02": "at x"}),
    json.dumps([{"log_level": "WARN", "stack_trace_14": "deep", "stack_trace_01": "E"}, 7, "s"]),
    json.dumps({"multi_thread_id": "main", "stack_trace_01": None, "stack_trace_03": None}),
    "",
    " ",
    None,
    "{broken",
]


def test_validation_counts(spark):
    got = {r["problem"]: r["count"] for r in fr.log_validation_report(feed_rows(spark, RECORDS)).collect()}
    assert got == {
        "null_value": 1, "empty": 1, "blank": 1, "corrupt": 1, "array_record": 1, "scalar_in_array": 2,
        "missing_level": 1, "noncanonical_level": 1, "nonstring_thread": 1, "missing_exception_line": 1,
        "frames_beyond_13": 1,
    }


def test_event_time_forms(spark):
    arrivals = [
        {"timestamp": "2026-11-02T09:30:00+09:00", "log_level": "A"},
        {"timestamp": 1793577600000, "log_level": "B"},
        {"timestamp": "2026-11-02T00:00:00", "log_level": "C"},
        {"timestamp": "yesterday", "log_level": "D"},
        {"log_level": "E"},
    ]
    start = dt.datetime(2026, 11, 2, 1, 0, 0)
    feed = feed_rows(spark, [json.dumps(a) for a in arrivals], start=start, step_seconds=0.0)
    objs = logs.log_objects(feed, ["log_level", ("event_ts", "timestamp")], kind_fields=[("event_ts", "timestamp")])
    got = {r["log_level"]: r["lag_seconds"] for r in fr.with_event_time(objs).collect()}
    # 09:30+09:00 is 00:30 UTC, 30 minutes before a 01:00 arrival; the epoch value is 2026-11-02 00:00 UTC.
    assert got["A"] == 1800.0
    assert got["B"] == 3600.0
    assert got["C"] is None and got["D"] is None and got["E"] is None
    late = fr.late_records(objs, 600.0).select("log_level").collect()
    assert sorted(r[0] for r in late) == ["A", "B"]


def test_error_levels_ignore_case_and_spaces(spark):
    df = spark.createDataFrame([(" error ",), ("Fatal",), ("ERRORS",), (None,)], "log_level string")
    assert [r[0] for r in df.select(fr.is_error_level(F.col("log_level"))).collect()] == [True, True, False, None]


def test_heavy_signatures_keep_the_allowed_error(spark, data_dir):
    """Every signature above 1% appears, none below 0.5%, within 0.5% of all objects."""
    from pyspark.sql import functions as F

    from faultline.plans import feed
    from faultline.schema import SIGNATURE
    from faultline.sources import logs
    from faultline.sources.tables import read_table

    tables = str(data_dir / "sf0.001")
    objects = logs.log_objects(read_table(spark, tables, "log_feed"), SIGNATURE)
    exact = {tuple(r)[:-1]: r["n"] for r in objects.groupBy(*SIGNATURE).agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    found = {tuple(r)[:-1]: r["est_objects"] for r in feed.approx_top_signatures(spark, tables).collect()}
    assert {s for s, n in exact.items() if n >= 0.01 * total} <= found.keys()
    assert all(exact[s] >= 0.005 * total and abs(exact[s] - n) <= 0.005 * total for s, n in found.items())
