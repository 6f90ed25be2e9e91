"""Streaming the feed's payloads to a table with checkpointed progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.feed import payload


def start_payloads(records_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Write each record's payload (value as text, key dropped) to Parquet at
    ``path``. The file sink and the checkpoint make the output exactly-once."""
    w = (payload(records_stream).writeStream.format("parquet")
         .option("path", path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("topic string, partition int, offset bigint, timestamp timestamp_ntz, payload string") \
        .parquet(path)
