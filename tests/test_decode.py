"""Decoding feed records into log objects."""

from faultline.sources import logs
from faultline.sources.feed import dedup_positions
from tests.helpers import feed_rows

# Payloads made up for the test, including deliberately broken ones.
PAYLOADS = [
    '{"log_level": "ERROR", "message": "one", "stack_trace_01": "E"}',
    '[{"log_level": "WARN"}, 5, {"log_level": "INFO", "multi_thread_id": 7}]',
    "oops",
    "",
    "  \t\n",
    None,
    '{"log_level": "ERROR", "message": "cut',
    "42",
    '{"Log_Level": "case", "mdc": {"a": [1, 2]}, "stack_trace_14": "deep"}',
]


def test_objects_and_positions(spark):
    objs = logs.parse_log_objects(feed_rows(spark, PAYLOADS)).orderBy("offset", "position").collect()
    got = [(r["offset"], r["position"], r["log_level"], r["multi_thread_id"]) for r in objs]
    assert got == [(0, 0, "ERROR", None), (1, 0, "WARN", None), (1, 2, "INFO", "7"), (8, 0, None, None)]


def test_kinds_of_payloads(spark):
    kinds = [r["kind"] for r in logs.classify(feed_rows(spark, PAYLOADS)).orderBy("offset").collect()]
    assert kinds == ["object", "array", "corrupt", "empty", "blank", "null_value", "corrupt", "corrupt", "object"]


def test_corrupt_records_keep_payload_and_position(spark):
    got = sorted((r["offset"], r["corrupt_record"]) for r in logs.corrupt_records(feed_rows(spark, PAYLOADS)).collect())
    assert got == [(2, "oops"), (6, '{"log_level": "ERROR", "message": "cut'), (7, "42")]


def test_infer_schema_kinds(spark):
    rows = {r["field"]: (r["objects"], r["kinds"]) for r in logs.infer_log_schema(feed_rows(spark, PAYLOADS)).collect()}
    assert rows["log_level"] == (3, ["string"])
    assert rows["multi_thread_id"] == (1, ["number"])
    assert rows["mdc"] == (1, ["object"])
    assert rows["Log_Level"] == (1, ["string"])


def test_replayed_positions_count_once(spark):
    feed = feed_rows(spark, ['{"log_level": "ERROR"}'] * 2)
    replay = feed.unionByName(feed)
    assert dedup_positions(replay).count() == 2
    assert logs.log_objects(replay, ["log_level"]).count() == 2
    assert logs.log_objects(replay, ["log_level"], dedup=False).count() == 4


def test_missing_field_in_every_record_is_null(spark):
    objs = logs.log_objects(feed_rows(spark, ['{"log_level": "ERROR"}']))
    assert objs.first()["stack_trace_13"] is None


def test_incomplete_objects_are_quarantined(spark):
    """Records made up for the test: text after an object, two objects, and an
    array without objects."""
    from faultline.sources import logs

    texts = ['{"log_level":"ERROR"}', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1,2]", '[{"a":1},2]', "[]",
             '{"a":1}]', '{"a":1}] x', '[{"a":1}]]', '{"a":1}] x}', '{"a":1},0]', '{"a":1}, "x"]']
    records = spark.createDataFrame([(bytearray(t.encode()), "t", 0, i) for i, t in enumerate(texts)],
                                    "value binary, topic string, partition int, offset long")
    records = records.selectExpr("*", "timestamp'2026-11-02' AS timestamp")
    parsed = {r["offset"] for r in logs.parse_log_objects(records).collect()}
    assert parsed == {0, 5}
    assert {r["offset"] for r in logs.corrupt_records(records).collect()} == {1, 2, 3, 4, *range(6, 13)}
