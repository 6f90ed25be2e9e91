"""The experiment-marker monitor over plain-text log lines.

Lines are cut into short broker-time batches; a batch is marked when one of
its lines carries the marker, and then every line of the batch is kept.
Two rules exist: ``contains`` (the marker anywhere in the line, the default)
and ``equals`` (the whole line must be the marker, a stricter rule kept for
comparison).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.schema import MARKER, MONITOR_INTERVAL_SECONDS


def lines(records: DataFrame, seconds: int = MONITOR_INTERVAL_SECONDS) -> DataFrame:
    """Records as text lines with their broker-time ``batch_id``; a NULL value
    is no line."""
    return (records.where(F.col("value").isNotNull())
            .select(tf.batch_id("timestamp", seconds).alias("batch_id"), "topic", "partition", "offset",
                    F.col("value").cast("string").alias("line")))


def matches(line: Column, marker: str = MARKER, match: str = "contains") -> Column:
    """Whether a line carries the marker under the ``contains`` or ``equals`` rule
    (case, width and white space all matter)."""
    if match == "equals":
        return line == F.lit(marker)
    if match == "contains":
        return F.instr(line, marker) > 0
    raise ValueError(f"unknown match rule {match!r}")


def marked_batches(lines_df: DataFrame, marker: str = MARKER, match: str = "contains") -> DataFrame:
    """Every line of each batch in which some line matches the marker.

    The marked batch ids come from a partial aggregate (one row per batch) and
    the lines are kept by a semi-join on them; a very large batch is split by
    adaptive skew handling rather than landing whole in one task.
    """
    marked = (lines_df.where(matches(F.col("line"), marker, match))
              .select("batch_id").distinct())
    return lines_df.join(marked, "batch_id", "left_semi")


def marker_batch_counts(lines_df: DataFrame, marker: str = MARKER) -> DataFrame:
    """Per batch: lines and matches under both rules."""
    return (lines_df.groupBy("batch_id")
            .agg(F.count("*").alias("lines"),
                 F.count_if(matches(F.col("line"), marker, "contains")).alias("contains_marker"),
                 F.count_if(matches(F.col("line"), marker, "equals")).alias("equals_marker"))
            .withColumn("marked_contains", F.col("contains_marker") > 0)
            .withColumn("marked_equals", F.col("equals_marker") > 0))
