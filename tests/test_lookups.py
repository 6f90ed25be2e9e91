"""The context of first failures and the lookup of known ones, by brute force."""

import datetime as dt
import json
import random

from faultline.operators.context import first_failure_context
from faultline.schema import OUTBOX_SCHEMA
from faultline.sources import logs
from tests.helpers import T0, feed_rows


def test_context_reaches_over_intervals_and_passes_over_missing_messages(spark):
    draw = random.Random(5)
    values, keys = [], []
    for i in range(400):
        record = {} if draw.random() < 0.3 else {"message": f"m{i}"}
        if draw.random() < 0.2:
            record["stack_trace_01"] = f"Error{draw.randrange(40)}"
        values.append(json.dumps(record))
        keys.append(draw.choice(["a-1", "a-1", "a-1", "b-1", None]))
    expected, seen, logged = set(), set(), {}
    for i, (value, key) in enumerate(zip(values, keys, strict=True)):
        record, before = json.loads(value), logged.setdefault(key, [])
        trace = record.get("stack_trace_01")
        if trace and trace not in seen:
            seen.add(trace)
            expected.add((trace, key, T0 + dt.timedelta(seconds=7 * i), record.get("message"), tuple(before[-5:])))
        if "message" in record:
            before.append(record["message"])
    objects = logs.log_objects(feed_rows(spark, values, step_seconds=7, keys=keys), keep=("topic", "partition", "offset", "timestamp", "key"))
    for seconds in (20, 60, 100_000):
        got = first_failure_context(objects, seconds=seconds).collect()
        assert len(got) == len(expected)
        assert {(r["stack_trace_01"], r["service"], r["failed_at"], r["message"], tuple(r["context"])) for r in got} == expected


def test_context_of_an_empty_feed(spark):
    objects = logs.log_objects(feed_rows(spark, []), keep=("topic", "partition", "offset", "timestamp", "key"))
    assert first_failure_context(objects).collect() == []


def _outbox(spark, alerts):
    names = OUTBOX_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(a.get(n) for n in names) for a in alerts], OUTBOX_SCHEMA)
