"""Kafka-shaped record feeds: batch tables and streams.

A feed row is one delivered record: ``key``, ``value`` (binary), ``topic``,
``partition``, ``offset``, broker ``timestamp`` and ``timestampType``. Live
deployments read Kafka; stored feeds and replays read Parquet files with the
same schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schema import FEED_SCHEMA

POSITION = ["topic", "partition", "offset"]


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """Topics from a comma-separated list (or any iterable of names)."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t and t.strip()]


def read_feed_stream(
    spark: SparkSession,
    topics: str | Iterable[str],
    *,
    source: str = "kafka",
    path: str | None = None,
    bootstrap_servers: str | None = None,
    group_id: str | None = None,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to a comma-separated topic list as a stream of records.

    ``source='kafka'`` reads brokers (``bootstrap_servers``, optional consumer
    ``group_id``); ``source='parquet'`` replays stored feed files matching
    ``path`` (a folder or glob) and keeps only the subscribed topics.
    """
    names = topic_list(topics)
    if source == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(names)))
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        for k, v in options.items():
            reader = reader.option(k, v)
        df = reader.load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields])
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(source).load(path).where(F.col("topic").isin(names))


def payload(records: DataFrame, name: str = "payload") -> DataFrame:
    """Keep each record's value as UTF-8 text and drop the key."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").cast("string").alias(name),
    )


def dedup_positions(records: DataFrame) -> DataFrame:
    """One row per delivery position (topic, partition, offset).

    Replayed deliveries are identical in every column, including the
    position, so de-duplicating whole rows keeps exactly one row per
    position; producer retries sit at new offsets and stay. Whole-row
    ``distinct`` runs as a hash aggregate (a ``first()`` per position over
    array or string columns would need a sort-based aggregate), partial
    before the shuffle, and the rows are spread by hashing near-unique
    positions, so no key can be hot.
    """
    return records.distinct()


def duplicate_delivery_report(records: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Per (topic, partition): records, distinct positions, replayed copies and
    producer retries (a position whose key and value equal those at the
    previous offset, at most 3 s later), and the offset range.

    Comparing each offset with the previous one is a lag over offsets. A
    window over a whole Kafka partition would put a hot partition in one
    task, so offsets are cut into blocks of ``block_size``; the last row of
    each block is also copied into the next block so the first offset of a
    block still sees its predecessor. One shuffle on (topic, partition, block)
    serves both the de-duplication and the window.
    """
    from pyspark.sql import Window

    base = records.select(*POSITION, "key", "value", "timestamp",
                          F.floor(F.col("offset") / block_size).cast("bigint").alias("block"),
                          F.lit(False).alias("carried"))
    carried = (base.where(F.pmod(F.col("offset"), F.lit(block_size)) == block_size - 1)
               .withColumn("block", F.col("block") + 1)
               .withColumn("carried", F.lit(True)))
    positions = (base.unionByName(carried)
                 .repartition("topic", "partition", "block")
                 .dropDuplicates(["topic", "partition", "block", "offset"]))
    w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    flagged = positions.select(
        "topic", "partition", "offset", "carried",
        (F.col("key").eqNullSafe(F.lag("key").over(w))
         & F.col("value").eqNullSafe(F.lag("value").over(w))
         & (F.lag("offset").over(w) == F.col("offset") - 1)
         & (F.timestamp_diff("MICROSECOND", F.lag("timestamp").over(w), F.col("timestamp")) <= 3_000_000)
         ).alias("retry"),
    ).where(~F.col("carried"))
    per_position = flagged.groupBy("topic", "partition").agg(
        F.count("*").alias("positions"),
        F.count_if(F.coalesce(F.col("retry"), F.lit(False))).alias("retries"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    totals = records.groupBy("topic", "partition").agg(F.count("*").alias("records"))
    return (totals.join(per_position, ["topic", "partition"])
            .select("topic", "partition", "records", "positions",
                    (F.col("records") - F.col("positions")).alias("replayed"),
                    "retries", "min_offset", "max_offset"))
