"""Incidents: each service's failures joined while no long quiet time parts them.

The stream cuts time into cells as long as the quiet time. Failures of one cell
always belong together, so a cell needs no more than its first and last
failure and what its failures were. Micro-batches add such parts in any order
and never read them back; incidents follow from the cells, of which a service
has at most one for each quiet time, however many failures it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.schema import FRAMES, LOG_FIELDS
from faultline.sources import logs
from faultline.streaming import batches as sb
from faultline.streaming.deliveries import first_deliveries

QUIET_SECONDS = 300
PART_SCHEMA = ("service string, cell bigint, trace string, thread string, first timestamp_ntz, last timestamp_ntz, "
               "failures bigint, epoch bigint")


def failures(records: DataFrame) -> DataFrame:
    """Log objects with an exception line: position, service, time, trace and thread."""
    fields = [f for f in LOG_FIELDS if f in (*FRAMES, "multi_thread_id")]
    objects = logs.log_objects(records, fields, dedup=False, keep=("key", "topic", "partition", "offset", "timestamp"))
    return objects.where("stack_trace_01 IS NOT NULL").select(
        "topic", "partition", "offset", "position", "timestamp", F.col("key").cast("string").alias("service"),
        F.md5(F.to_json(F.array(*FRAMES))).alias("trace"), F.col("multi_thread_id").alias("thread"))


def incident_parts(rows: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """Failures counted by service, cell, trace and thread. Parts of the same
    failures seen at different times add up."""
    return rows.groupBy("service", tf.batch_id("timestamp", quiet).alias("cell"), "trace", "thread").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("failures"))


def incidents(parts: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """One row per incident: a largest run of a service's failures of which
    neighbours are at most ``quiet`` seconds apart. A null service is one of
    its own."""
    cells = parts.groupBy("service", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("service").orderBy("cell")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = cells.select(F.col("service").alias("of"), F.col("cell").alias("in"), F.when(gap <= quiet * 1_000_000, 0).otherwise(1).alias("begins"))
    numbered = begins.withColumn("incident", F.sum("begins").over(Window.partitionBy("of").orderBy("in")))
    return (parts.join(numbered, F.col("service").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in")))
            .groupBy("service", "incident")
            .agg(F.min("first").alias("incident_start"), F.max("last").alias("incident_end"), F.sum("failures").alias("failures"),
                 F.count_distinct("trace").alias("traces"), F.count_distinct("thread").alias("threads")).drop("incident"))


def process_batch(root: str, quiet: int = QUIET_SECONDS):
    """The ``foreachBatch`` function of the incident stream."""

    def process(records: DataFrame, epoch_id: int) -> None:
        rows = failures(logs.spread_for_decoding(records)).persist()
        fresh = first_deliveries(rows, f"{root}/offsets", epoch_id)
        (incident_parts(fresh, quiet).withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/parts"))
        rows.unpersist()

    return process


def start_incidents(records_stream: DataFrame, root: str, quiet: int = QUIET_SECONDS, available_now: bool = True,
                    processing_time: str = "60 seconds"):
    """Start the incident stream writing under ``root``; returns the query.
    ``quiet`` must stay the same over restarts."""
    return sb.run_stream(records_stream, process_batch(root, quiet), f"{root}/checkpoint",
                         available_now=available_now, processing_time=processing_time)


def read_incidents(spark: SparkSession, root: str, quiet: int = QUIET_SECONDS) -> DataFrame:
    """All incidents up to the last micro-batch, those still open included."""
    return incidents(spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts"), quiet)
