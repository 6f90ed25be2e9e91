"""Families of failures whose traces differ by one caller frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.components import connected_components
from faultline.schema import FRAMES, MIN_FREQUENT_COUNT


def failure_families(summary: DataFrame, min_count: int = MIN_FREQUENT_COUNT) -> DataFrame:
    """Stored failures merged over traces that become equal once at most one
    frame after the exception line is taken from each.

    Per family: its smallest trace as text, distinct traces and batches, the
    total count, and the batches in which the family is frequent although each
    of its rows is rare. Rows without an exception line are left out, repeated
    rows count once.

    Each trace names itself and its versions short of one frame; traces that
    share a version are linked to the first of them, so that a version common
    to very many traces gives one link for each. Joins are merge joins, as both
    sides grow with the store and its compressed size is no guide to theirs.
    """
    rows = (summary.distinct().where(F.col("stack_trace_01").isNotNull())
            .select("batch_id", "Number", F.filter(F.array(*FRAMES), lambda f: f.isNotNull()).alias("frames")))
    traces = rows.select("frames").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    frames = F.col("frames")
    shorter = F.transform(F.sequence(F.lit(1), F.size(frames)), lambda gap: F.when(gap == 1, frames).otherwise(
        F.concat(F.slice(frames, F.lit(1), gap - 1), F.slice(frames, gap + 1, F.size(frames)))))
    versions = traces.select("id", F.explode(F.array_distinct(shorter)).alias("version"))
    first = versions.groupBy("version").agg(F.min("id").alias("dst"))
    links = versions.join(first.hint("merge"), "version").where("id <> dst").select(F.col("id").alias("src"), "dst")
    family = traces.join(connected_components(links).hint("merge"), "id", "left").select(
        "frames", F.coalesce("component", "id").alias("family")).checkpoint()

    batches = (rows.groupBy("frames", "batch_id").agg(F.sum("Number").alias("n"), F.max("Number").alias("most"))
               .join(family.hint("merge"), "frames").groupBy("family", "batch_id").agg(F.sum("n").alias("n"), F.max("most").alias("most"))
               .groupBy("family").agg(F.count("*").alias("batches"), F.sum("n").alias("total_number"),
                                      F.count_if((F.col("n") >= min_count) & (F.col("most") < min_count)).alias("hidden_batches")))
    names = family.groupBy("family").agg(F.min(F.array_join("frames", "\n")).alias("trace"), F.count("*").alias("traces"))
    return names.join(batches.hint("merge"), "family").select("trace", "traces", "batches", "total_number", "hidden_batches")
