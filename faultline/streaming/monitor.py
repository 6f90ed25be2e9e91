"""The experiment-marker monitor stream.

Plain-text lines are cut into 2 s broker-time batches; every line of a batch
in which some line contains the marker is kept. The lines are joined with the
marked ones of the same feed, so a line waits in the stream's state until a
marker turns up in its batch or none can any more. Kept lines are written as
text with one folder per batch, and recorded with their delivery position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.operators import marker
from faultline.schema import MARKER, MONITOR_INTERVAL_SECONDS
from faultline.sources import stores
from faultline.sources.feed import POSITION
from faultline.streaming import batches as sb

KEPT_SCHEMA = "batch_id bigint, topic string, partition int, offset bigint, line string, epoch bigint"


def kept_lines(records_stream: DataFrame, marker_text: str = MARKER, match: str = "contains",
               interval: int = MONITOR_INTERVAL_SECONDS, delay: str = "10 minutes") -> DataFrame:
    """Every line of each marked batch, once, as a stream.

    Lines and markers may come in any order, up to ``delay`` behind the newest
    record of an earlier micro-batch. What is later than that is dropped, be it
    a late line or a repeated delivery.
    """
    at = F.timestamp_micros(tf.epoch_micros("timestamp"))
    lines = records_stream.where("value IS NOT NULL").select(
        at.alias("at"), tf.batch_id("timestamp", interval).alias("batch_id"), *POSITION, F.col("value").cast("string").alias("line"))
    marked = (lines.where(marker.matches(F.col("line"), marker_text, match))
              .select(F.col("at").alias("marked_at"), F.col("batch_id").alias("marked_batch")).withWatermark("marked_at", delay))
    once = lines.withWatermark("at", delay).dropDuplicatesWithinWatermark(POSITION)
    span = F.expr(f"INTERVAL {interval} SECONDS")
    near = (F.col("marked_at") >= F.col("at") - span) & (F.col("marked_at") <= F.col("at") + span)
    return once.join(marked, (F.col("batch_id") == F.col("marked_batch")) & near, "left_semi").drop("at")


def write_kept(root: str):
    """The ``foreachBatch`` function of the monitor stream."""

    def process(kept: DataFrame, epoch_id: int) -> None:
        out = kept.withColumn("epoch", F.lit(epoch_id).cast("bigint")).persist()
        (stores.clustered(out, ["epoch"], stores.offset_block()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/kept"))
        if not out.isEmpty():
            stores.write_lines(out, f"{root}/lines", folders=["batch_id", "epoch"])
        out.unpersist()

    return process


def start_monitor(spark: SparkSession, records_stream: DataFrame, root: str, marker_text: str = MARKER,
                  match: str = "contains", available_now: bool = True, processing_time: str = "2 seconds",
                  delay: str = "10 minutes"):
    """Start the monitor stream writing under ``root``; returns the query."""
    return sb.run_stream(kept_lines(records_stream, marker_text, match, delay=delay), write_kept(root), f"{root}/checkpoint",
                         available_now=available_now, processing_time=processing_time)


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/kept").drop("epoch")
