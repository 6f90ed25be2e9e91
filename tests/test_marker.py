"""The marker monitor's two matching rules."""

import datetime as dt

from faultline.operators import marker
from faultline.schema import FEED_SCHEMA


def test_equals_and_contains_rules(spark):
    t0 = dt.datetime(2026, 11, 2, 0, 0, 0)
    # Monitor lines made up for the test, with near misses of the marker.
    lines = [("start", 0), ("EXP-", 0), ("EXP-42 boom", 2), ("at a.B.c", 2), ("ok", 4), (" EXP-", 6), ("exp-", 6),
             ("ＥＸＰ-", 8)]
    rows = [(None, l.encode(), "app-monitor", 0, i, t0 + dt.timedelta(seconds=s), 0) for i, (l, s) in enumerate(lines)]
    df = marker.lines(spark.createDataFrame(rows, FEED_SCHEMA), 2)
    eq = sorted({r["batch_id"] for r in marker.marked_batches(df, match="equals").collect()})
    co = sorted({r["batch_id"] for r in marker.marked_batches(df, match="contains").collect()})
    base = int(t0.replace(tzinfo=dt.timezone.utc).timestamp()) // 2
    assert eq == [base]
    assert co == [base, base + 1, base + 3]
    assert marker.marked_batches(df, match="contains").count() == 6
