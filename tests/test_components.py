"""Connected components against a union-find over all edges."""

import random

from faultline.operators import components
from faultline.plans import summary
from tests.helpers import frames, summary_rows


def test_components_with_one_very_large_star(spark, monkeypatch):
    monkeypatch.setattr(components, "_contract", lambda batches: batches)  # so that the star reaches the joins
    rng = random.Random(2)
    edges = [(7, v) for v in range(1000, 9000)] + [(v, v + 1) for v in range(20_000, 20_060)]
    edges += [(rng.randint(30_000, 34_000), rng.randint(30_000, 34_000)) for _ in range(1500)] + [(5, 5), (8999, 3), (None, 4)]
    rng.shuffle(edges)
    found = components.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert dict(map(tuple, found.collect())) == components.spanning_stars(*zip(*real))


def test_families_never_broadcast_the_stored_rows(spark, scratch_dir):
    rows = [{"batch_id": b, "date_time": "t", "Number": 2, **frames("x.Error", "at a", *["at b"] * (b % 2))} for b in range(4)]
    summary_rows(spark, rows).write.parquet(f"{scratch_dir}/failure_summaries.parquet")
    found = summary.failure_family_job(spark, scratch_dir)
    assert [tuple(r) for r in found.collect()] == [("x.Error\nat a", 2, 4, 8, 0)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
