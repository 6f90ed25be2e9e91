"""Small builders for test inputs."""

import datetime as dt

from faultline.schema import FEED_SCHEMA, FRAMES, SUMMARY_SCHEMA

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def feed_rows(spark, values, topic="app-logs", partition=0, start=T0, step_seconds=1.0, keys=None):
    """A feed of records with the given payloads (str, bytes or None), one
    offset apart and ``step_seconds`` apart in broker time."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        k = None if keys is None else (keys[i].encode() if keys[i] is not None else None)
        rows.append((k, b, topic, partition, i, start + dt.timedelta(seconds=i * step_seconds), 0))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def summary_rows(spark, rows):
    """Summary rows from dicts; absent columns are NULL."""
    names = SUMMARY_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SUMMARY_SCHEMA)


def frames(*lines):
    return {FRAMES[i]: line for i, line in enumerate(lines)}


def same_rows(a, b) -> bool:
    """Whether two lists of rows are equal as multisets."""
    from collections import Counter

    return Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
