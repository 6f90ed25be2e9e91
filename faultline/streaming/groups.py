"""The marker monitor resumed for consumer groups that stopped at different places.

Every group goes on where its latest commit says. It keeps the lines of a 2 s
batch if one of the lines that it still has to read there holds the marker, so
the same batch may be marked for one group and not for another. Lines wait in a
staging store, as a micro-batch may end within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import marker
from faultline.schema import MARKER, MONITOR_INTERVAL_SECONDS
from faultline.sources import stores
from faultline.streaming import batches as sb

#: Batches in a folder of the staging store: ten minutes of them.
SPAN = 300
POSITION_SCHEMA = "group_id string, topic string, partition int, next_offset bigint"
KEPT_SCHEMA = "group_id string, batch_id bigint, topic string, partition int, offset bigint, line string, stage_group bigint"


def committed_positions(commits: DataFrame) -> DataFrame:
    """The first offset that each group has not read yet in each partition with
    a commit of it: that of the latest commit, even if an earlier one was higher."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("next_offset"))


def group_lines(lines: DataFrame, positions: DataFrame, text: str = MARKER) -> DataFrame:
    """``lines`` once for each group that keeps them.

    A group reads the topics in which it has a position, from there on or, in
    partitions without one, from the start. Only batches with a marker at all
    are dealt to the groups.
    """
    topics = positions.select("group_id", "topic").distinct()
    read = (marker.marked_batches(lines, text).join(topics, "topic").join(positions, ["group_id", "topic", "partition"], "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset"))
    marked = read.where(marker.matches(F.col("line"), text)).select("group_id", "batch_id").distinct()
    return read.join(marked, ["group_id", "batch_id"], "left_semi")


def process_batch(spark: SparkSession, root: str, text: str = MARKER, interval: int = MONITOR_INTERVAL_SECONDS):
    """The ``foreachBatch`` function of the replay."""

    def process(records: DataFrame, epoch_id: int) -> None:
        positions = spark.read.schema(POSITION_SCHEMA).parquet(f"{root}/start")
        lines = marker.lines(records, interval).persist()
        if not lines.isEmpty():
            sb.stage(lines, f"{root}/staging", epoch_id, SPAN)
            known = sb.staged_groups(lines, f"{root}/staging", SPAN).drop("epoch").distinct()
            kept = group_lines(known, positions, text).persist()
            (stores.clustered(kept, ["stage_group"], stores.offset_block()).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("stage_group").parquet(f"{root}/kept"))
            stores.write_lines(kept, f"{root}/lines", folders=["group_id", "batch_id"])
            kept.unpersist()
        lines.unpersist()
        ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        (positions.select("group_id", "topic").distinct().join(ends, "topic").withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/read"))

    return process


def start_group_replay(spark: SparkSession, records_stream: DataFrame, commits: DataFrame, root: str, text: str = MARKER,
                       available_now: bool = True, processing_time: str = "2 seconds"):
    """Start the replay writing under ``root``; returns the query.

    Text goes to ``lines``, one folder for each group and batch. The positions
    of the first start are stored, so that a restart under the same ``root``
    completes half-read batches, whatever has been committed since.
    """
    committed_positions(commits).write.mode("ignore").parquet(f"{root}/start")
    return sb.run_stream(records_stream, process_batch(spark, root, text), f"{root}/checkpoint",
                         available_now=available_now, processing_time=processing_time)


def read_group_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that each group keeps."""
    return spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/kept").drop("stage_group")


def new_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each group stands after the replay, to be committed once its lines
    have been delivered. A run that starts there repeats no line."""
    start = spark.read.schema(POSITION_SCHEMA).parquet(f"{root}/start")
    read = spark.read.schema(f"{POSITION_SCHEMA}, epoch bigint").parquet(f"{root}/read").drop("epoch")
    return start.unionByName(read).groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))
