"""Signature summaries and the frequent / rare split.

A signature is level, thread and the first 13 stack-trace lines. Grouping
treats NULLs as equal values. ``Number`` counts objects with a non-NULL
exception line (``stack_trace_01``), so a group without one is 0 however many
objects it holds. Counts are per batch and are never summed across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.schema import MIN_FREQUENT_COUNT, SIGNATURE, SUMMARY_COLUMNS, SUMMARY_STORE_COLUMNS

# Order that decides which object's message represents a group: earliest by
# broker time, then by delivery position and array index.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset", "position"]


def summarize(
    objects: DataFrame,
    keys: Sequence[str] = SIGNATURE,
    batch: Sequence[str | Column] = (),
    order_by: Sequence[str] = ARRIVAL_ORDER,
    records: bool = False,
) -> DataFrame:
    """One row per (batch..., signature) with ``Number`` and a sample message.

    The sample message is that of the earliest object by ``order_by``, so the
    choice is deterministic. Aggregation is partial before the shuffle, so a
    hot signature is combined map-side and never lands whole in one task.
    """
    aggs = [
        F.count("stack_trace_01").alias("Number"),
        F.min_by("message", F.struct(*[F.col(c) for c in order_by])).alias("message"),
    ]
    if records:
        aggs.insert(0, F.count("*").alias("records"))
    return objects.groupBy(*batch, *keys).agg(*aggs)


def partial_summary(objects: DataFrame, seconds: int) -> DataFrame:
    """Per ``seconds`` batch and signature: ``Number`` and ``earliest``, the
    message of the earliest object behind its place in the feed. Partial
    summaries of different objects merge, see :func:`merged_summary`."""
    return with_batch(objects, seconds).groupBy("batch_id", *SIGNATURE).agg(
        F.count("stack_trace_01").alias("Number"), F.min(F.struct(*ARRIVAL_ORDER, "message")).alias("earliest"))


def merged_summary(parts: DataFrame, seconds: int) -> DataFrame:
    """The summary store rows of partial summaries."""
    groups = parts.groupBy("batch_id", *SIGNATURE).agg(F.sum("Number").alias("Number"), F.min("earliest")["message"].alias("message"))
    return stamp_summary(groups, seconds).select(*SUMMARY_STORE_COLUMNS)


def with_batch(objects: DataFrame, seconds: int, ts: str = "timestamp") -> DataFrame:
    """Add ``batch_id``: the ``seconds``-long interval of the broker time."""
    return objects.withColumn("batch_id", tf.batch_id(ts, seconds))


def stamp_summary(groups: DataFrame, seconds: int, with_message: bool = True, with_batch_id: bool = True) -> DataFrame:
    """Stamp each batch's rows with the interval start as
    ``yyyy-MM-dd HH:mm:ss.SSS`` and fix the summary column order."""
    stamped = groups.withColumn("date_time", tf.stamp(tf.batch_start("batch_id", seconds)))
    cols = [c for c in SUMMARY_COLUMNS if with_message or c != "message"]
    if with_batch_id:
        cols = ["batch_id", *cols]
    return stamped.select(*cols)


def batch_summary(objects: DataFrame, seconds: int) -> DataFrame:
    """The summary store rows of a set of log objects: per ``seconds`` batch of
    broker time and signature, ``Number`` and a sample message."""
    groups = summarize(with_batch(objects, seconds), batch=["batch_id"])
    return stamp_summary(groups, seconds).select(*SUMMARY_STORE_COLUMNS)


def frequent_failures(summary: DataFrame, min_count: int = MIN_FREQUENT_COUNT) -> DataFrame:
    """Rows whose per-batch count marks a frequent failure (``Number >= min_count``)."""
    return summary.where(F.col("Number") >= min_count)


def rare_failures(summary: DataFrame, min_count: int = MIN_FREQUENT_COUNT) -> DataFrame:
    """The complement of :func:`frequent_failures`: ``Number < min_count``, zero included."""
    return summary.where(F.col("Number") < min_count)


def cluster_budget(summary: DataFrame, min_count: int = MIN_FREQUENT_COUNT, max_k: int | None = None) -> DataFrame:
    """One row: ``n_frequent``, ``n_rare``, ``k = n_frequent div 2`` and whether
    clustering runs (``k > 1`` and rare rows exist).

    ``k`` depends on the frequent rows but applies to the rare ones; it has no
    upper limit unless ``max_k`` is given.
    """
    row = summary.agg(
        F.count_if(F.col("Number") >= min_count).alias("n_frequent"),
        F.count_if(F.col("Number") < min_count).alias("n_rare"),
    )
    k = F.floor(F.col("n_frequent") / 2).cast("bigint")
    if max_k is not None:
        k = F.least(k, F.lit(max_k).cast("bigint"))
    return (row.withColumn("k", k)
            .withColumn("clusters", (F.col("k") > 1) & (F.col("n_rare") > 0))
            .select("n_frequent", "n_rare", "k", "clusters"))
