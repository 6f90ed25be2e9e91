"""Families, saved models, previews and item numbers on small tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from faultline.operators import alerts
from faultline.operators.families import failure_families
from faultline.plans import triage
from faultline.schema import FRAMES
from tests.helpers import frames, summary_rows


def _families(rows):
    """Families by comparing every two traces."""
    traces = sorted({tuple(r[f] for f in FRAMES if r[f] is not None) for r in rows if r["stack_trace_01"] is not None})

    def versions(t):
        return {t} | {t[:i] + t[i + 1:] for i in range(1, len(t))}

    group = {t: {t} for t in traces}
    for a in traces:
        for b in traces:
            if versions(a) & versions(b) and group[a] is not group[b]:
                both = group[a] | group[b]
                for t in both:
                    group[t] = both
    per = defaultdict(list)
    for r in set(rows):
        if r["stack_trace_01"] is not None:
            per[min("\n".join(t) for t in group[tuple(r[f] for f in FRAMES if r[f] is not None)])].append(r)
    out = set()
    for name, members in per.items():
        batches = defaultdict(list)
        for r in members:
            batches[r["batch_id"]].append(r["Number"])
        out.add((name, len({tuple(r[f] for f in FRAMES if r[f] is not None) for r in members}), len(batches),
                 sum(r["Number"] for r in members), sum(sum(n) >= 3 > max(n) for n in batches.values())))
    return out


def test_families_match_all_pairs(spark, data_dir):
    small = summary_rows(spark, [
        {"batch_id": 1, "Number": 2, **frames("E", "a", "b")}, {"batch_id": 1, "Number": 1, **frames("E", "a", "c")},
        {"batch_id": 1, "Number": 1, **frames("E", "a", "c")}, {"batch_id": 2, "Number": 4, **frames("E", "a", "c", "d")},
        {"batch_id": 2, "Number": 1, **frames("F", "a", "b")}, {"batch_id": 3, "Number": 0}])
    stored = spark.read.parquet(str(data_dir / "sf0.001" / "failure_summaries.parquet"))
    for table in (small, stored):
        assert {tuple(r) for r in failure_families(table).collect()} == _families(table.collect())


def test_item_numbers_have_no_gaps(spark):
    frequent = spark.range(200).select((F.col("id") % 7).alias("batch_id"), F.concat(F.lit("t"), F.col("id") % 50).alias("display_text"))
    reps = spark.range(5).select(F.col("id").cast("int").alias("cluster"), F.lit("r").alias("display_text"))
    rows = sorted(alerts.alert_items(frequent.repartition(9), reps).collect())
    assert [r["item_no"] for r in rows] == list(range(1, 206))
    expected = [t for _, t in sorted((r["batch_id"], r["display_text"]) for r in frequent.collect())] + ["r"] * 5
    assert [r["text"] for r in rows] == expected


def test_preview_lists_every_item(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    row, again = triage.triage_digest_preview(spark, tables).collect() + triage.triage_digest_preview(spark, tables).collect()
    assert row["body"].count("\r\r[") == row["n_items"] and str(row["n_items"]) in row["body"].split("\r\r[")[0]
    assert row["batch_ids"] == again["batch_ids"] and row["k"] == row["n_frequent"] // 2


def test_saved_model_flags_only_new_rows(spark, data_dir):
    rows = triage.saved_model_outlier_job(spark, str(data_dir / "sf0.001")).collect()
    known = sorted((r["square_distance"] for r in rows if r["known"]), reverse=True)
    cut = known[min(4, len(known) - 1)]
    assert all(r["is_outlier"] == (not r["known"] and r["square_distance"] >= cut) for r in rows)
    assert len({(r["analysis_text"], r["cluster"], r["square_distance"]) for r in rows}) == len({r["analysis_text"] for r in rows})
    stored = spark.read.parquet(str(data_dir / "sf0.001" / "failure_summaries.parquet"))
    assert len(rows) == stored.distinct().count()


def test_fitted_flags_and_representatives(spark, data_dir):
    flags = triage.fitted_outlier_flags(spark, str(data_dir / "sf0.001")).collect()
    far = sorted((r["square_distance"] for r in flags for _ in range(r["copies"])), reverse=True)
    assert all(r["is_outlier"] == (r["square_distance"] >= far[4]) for r in flags)
    reps = triage.fitted_representatives(spark, str(data_dir / "sf0.001")).collect()
    assert len({r["cluster"] for r in reps}) == len(reps)
