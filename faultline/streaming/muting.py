"""Alerts on frequent failures while the feed streams, with repeats muted.

Micro-batches add counts by signature and batch in any order and never read
them back. Alerts follow from the counts, so late records and restarts change
neither their number nor what they mute.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.summary import with_batch
from faultline.schema import AGGREGATE_INTERVAL_SECONDS, MIN_FREQUENT_COUNT, SIGNATURE
from faultline.sources import logs
from faultline.sources.feed import POSITION
from faultline.streaming import batches as sb
from faultline.streaming.deliveries import first_deliveries

#: Batches after an alert in which its signature raises no other: one hour.
MUTED_BATCHES = 30
_SIGNATURE_SCHEMA = ", ".join(f"{c} string" for c in SIGNATURE)


def failure_alerts(counts: DataFrame, muted: int = MUTED_BATCHES, min_count: int = MIN_FREQUENT_COUNT) -> DataFrame:
    """One row per alert: the signature, its batch_id and Number there, and
    how many later frequent batches it mutes, with their summed Number.

    ``counts`` has a Number for each signature and batch_id; several rows of
    one batch add up. A signature has one row for each of its frequent batches
    by the time its alerts are told apart, however many failures it has.
    """
    frequent = counts.groupBy("batch_id", *SIGNATURE).agg(F.sum("Number").alias("Number")).where(F.col("Number") >= min_count)

    def alerts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("batch_id", ignore_index=True)
        batch, total = rows["batch_id"].to_numpy(), np.cumsum(rows["Number"].to_numpy())
        starts, at = [], 0
        while at < len(batch):
            starts.append(at)
            at = int(np.searchsorted(batch, batch[at] + muted))
        first, last = np.array(starts), np.array([*starts[1:], len(batch)]) - 1
        return rows.iloc[starts].assign(muted_batches=last - first, muted_number=total[last] - total[first])

    return frequent.select(*SIGNATURE, "batch_id", "Number").groupBy(*SIGNATURE).applyInPandas(
        alerts, f"{_SIGNATURE_SCHEMA}, batch_id long, Number long, muted_batches long, muted_number long")


def process_batch(root: str, interval: int = AGGREGATE_INTERVAL_SECONDS):
    """The ``foreachBatch`` function of the alert stream."""

    def process(records: DataFrame, epoch_id: int) -> None:
        objects = logs.log_objects(logs.spread_for_decoding(records), SIGNATURE, dedup=False, keep=(*POSITION, "timestamp"))
        rows = objects.where("stack_trace_01 IS NOT NULL").persist()
        fresh = with_batch(first_deliveries(rows, f"{root}/offsets", epoch_id), interval)
        (fresh.groupBy("batch_id", *SIGNATURE).agg(F.count("*").alias("Number")).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/counts"))
        rows.unpersist()

    return process


def start_alerts(records_stream: DataFrame, root: str, available_now: bool = True, processing_time: str = "120 seconds"):
    """Start the alert stream writing under ``root``; returns the query."""
    return sb.run_stream(records_stream, process_batch(root), f"{root}/checkpoint",
                         available_now=available_now, processing_time=processing_time)


def read_alerts(spark: SparkSession, root: str, muted: int = MUTED_BATCHES) -> DataFrame:
    """All alerts up to the last micro-batch."""
    counts = spark.read.schema(f"batch_id long, {_SIGNATURE_SCHEMA}, Number long, epoch long").parquet(f"{root}/counts")
    return failure_alerts(counts, muted)
