"""Reading the stored tables of a deployment by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.schema import FEED_SCHEMA, OUTBOX_SCHEMA, SUMMARY_SCHEMA

_SCHEMAS = {
    "log_feed": FEED_SCHEMA,
    "monitor_feed": FEED_SCHEMA,
    "failure_summaries": SUMMARY_SCHEMA,
    "alert_outbox": OUTBOX_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``).

    Known tables are read with their declared schema, so a scan never depends
    on footer inference and column pruning reaches the Parquet reader.
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
