"""Jobs over the stored monitor feed (``monitor_feed``) of plain-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import marker
from faultline.schema import MARKER, MONITOR_INTERVAL_SECONDS
from faultline.sources import feed, stores
from faultline.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, dedup: bool = False) -> DataFrame:
    records = read_table(spark, tables_dir, "monitor_feed")
    if dedup:
        records = feed.dedup_positions(records)
    return marker.lines(records, MONITOR_INTERVAL_SECONDS)


def marked_batches_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line (repeats kept) of each 2 s batch where a line contains 'EXP-'."""
    return marker.marked_batches(_lines(spark, tables_dir), MARKER, "contains").select("batch_id", "line")


def marked_batches_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of each 2 s batch where a line is exactly 'EXP-'."""
    return marker.marked_batches(_lines(spark, tables_dir), MARKER, "equals").select("batch_id", "line")


def marker_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2 s batch: lines and marker matches under both rules."""
    return marker.marker_batch_counts(_lines(spark, tables_dir), MARKER)


def marked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of marked batches, once per delivery position, with their position."""
    return marker.marked_batches(_lines(spark, tables_dir, dedup=True), MARKER, "contains").select(
        "batch_id", "topic", "partition", "offset", "line")


def marked_lines_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked lines written as text, one folder per batch, and read back."""
    from faultline.session import run_dir

    path = run_dir(spark, "marked_lines")
    stores.write_lines(marked_lines(spark, tables_dir), path)
    return stores.read_lines(spark, path)
