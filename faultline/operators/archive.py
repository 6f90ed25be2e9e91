"""A daily archive of summaries that no detector needs any more.

An archive row stands for one signature on one day. It names the batches it
holds, so rows of later runs add up with it and no batch is archived twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schema import DETECTORS, MIN_FREQUENT_COUNT, SIGNATURE
from faultline.sources import outbox as ob
from faultline.sources import stores

ARCHIVE_SCHEMA = (", ".join(f"{c} string" for c in SIGNATURE) + ", batch_ids array<bigint>, frequent_batches bigint, Number bigint, "
                  "first struct<date_time:string,batch_id:bigint,unnamed:boolean,message:string>, day string")


def closed_batches(outbox: DataFrame, detectors: tuple[str, ...] = DETECTORS) -> DataFrame:
    """The batch ids that alerts of all ``detectors`` have consumed."""
    return (ob.consumed_batches(outbox).where(F.col("detector").isin(*detectors))
            .groupBy("batch_id").count().where(F.col("count") == len(detectors)).select("batch_id"))


def archive_rows(summary: DataFrame, min_count: int = MIN_FREQUENT_COUNT) -> DataFrame:
    """``summary`` by day and signature, exact repeats counted once. ``first``
    orders messages by batch time, batch and text, absent ones last."""
    first = F.struct("date_time", "batch_id", F.col("message").isNull().alias("unnamed"), "message")
    frequent = F.count_distinct(F.when(F.col("Number") >= min_count, F.col("batch_id")))
    return summary.distinct().groupBy(F.substring("date_time", 1, 10).alias("day"), *SIGNATURE).agg(
        F.collect_set("batch_id").alias("batch_ids"),  # a day has a bounded number of batches
        frequent.alias("frequent_batches"), F.sum("Number").alias("Number"), F.min(first).alias("first"))


def archive_summaries(spark: SparkSession, summary: DataFrame, outbox: DataFrame, archive: str, store: str) -> None:
    """Add the closed batches of ``summary`` to the archive, one folder for
    each day, and write the rows of all others, unchanged, as a new summary
    store.

    Batches that the archive holds are left out, so a run may be repeated with
    the same table. One write adds all batches of a run, or none if it fails.
    """
    closed = closed_batches(outbox)
    archive_rows(summary.limit(0)).write.mode("append").partitionBy("day").parquet(archive)  # a first run finds an empty archive
    held = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(F.explode("batch_ids").alias("batch_id")).distinct()
    new = summary.join(closed, "batch_id", "left_semi").join(held, "batch_id", "left_anti")
    stores.clustered(archive_rows(new), ["day"]).write.mode("append").partitionBy("day").parquet(archive)
    summary.join(closed, "batch_id", "left_anti").write.parquet(store)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """One row per day and signature: batches, frequent_batches, Number and the
    earliest message."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).groupBy("day", *SIGNATURE).agg(
        F.sum(F.size("batch_ids")).alias("batches"), F.sum("frequent_batches").alias("frequent_batches"),
        F.sum("Number").alias("Number"), F.min("first")["message"].alias("message"))
