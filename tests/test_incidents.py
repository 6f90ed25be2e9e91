"""Incidents of a stream read in pieces, in any order, with repeated deliveries."""

import json
import os
import random

from pyspark.sql import functions as F

from faultline.sources import feed
from faultline.streaming import incidents
from tests.helpers import T0, feed_rows, same_rows


def test_shuffled_files_and_restarts_equal_one_computation(spark, scratch_dir):
    """Failures made up for the test: two services and one without a name."""
    rng = random.Random(3)
    values = [json.dumps({"stack_trace_01": f"E{rng.randint(0, 3)}", "multi_thread_id": rng.choice([None, "a", "b"])}) for _ in range(240)]
    values[10], values[11], values[12] = "[{}, {\"stack_trace_01\": \"E1\"}, {\"stack_trace_01\": \"E1\"}]", "{}", "no json"
    records = feed_rows(spark, values, keys=[rng.choice(["x", "y", None]) for _ in values])
    ends, at = [], 0.0
    for _ in values:
        at += rng.choice([0.0, 1.0, 299.9, 300.0, 300.001]) * (1 if rng.random() < 0.3 else 0.1)
        ends.append(at)
    times = F.element_at(F.lit(ends), (F.col("offset") + 1).cast("int"))
    records = records.withColumn("timestamp", F.timestamp_add("MILLISECOND", F.round(times * 1000).cast("int"), F.lit(T0).cast("timestamp_ntz"))).cache()
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    for k, part in enumerate([3, 0, 2, 1]):  # each part comes with some records delivered before
        rows = records.where(F.pmod("offset", F.lit(4)) == part).unionByName(records.where(F.pmod("offset", F.lit(9)) == k))
        rows.coalesce(1).write.parquet(f"{source}/{k}")
        stream = feed.read_feed_stream(spark, "app-logs", source="parquet", path=f"{source}/*")
        incidents.start_incidents(stream, out).awaitTermination()
    found = incidents.read_incidents(spark, out).collect()

    expected, rows = [], incidents.failures(records).orderBy("timestamp").collect()
    for service in ("x", "y", None):
        run = []
        for r in [r for r in rows if r["service"] == service] + [None]:
            if run and (r is None or (r["timestamp"] - run[-1]["timestamp"]).total_seconds() > 300):
                expected.append((service, run[0]["timestamp"], run[-1]["timestamp"], len(run), len({x["trace"] for x in run}),
                                 len({x["thread"] for x in run} - {None})))
                run = []
            run.append(r)
    assert len(expected) > 8 and same_rows(found, expected)
