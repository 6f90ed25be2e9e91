"""Jobs over the stored log feed (``log_feed``).

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame. Unless a job says otherwise, log objects are
counted once per delivery position: replayed copies of a record are dropped,
producer retries at new offsets count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import feed_reports as fr
from faultline.operators import context, trends
from faultline.schema import AGGREGATE_INTERVAL_SECONDS, LOG_FIELDS, SIGNATURE
from faultline.sources import feed, logs
from faultline.sources.tables import read_table

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_feed")


def _objects(spark: SparkSession, tables_dir: str, fields=LOG_FIELDS, **kw) -> DataFrame:
    return logs.log_objects(_feed(spark, tables_dir), fields, **kw)


def signature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects per stack-trace signature over the whole feed, with the
    earliest message; the same trace on two threads gives two rows."""
    return fr.signature_summary(_objects(spark, tables_dir))


def daily_signature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature summaries per UTC day of broker time (the replay batching
    used to compare engines on stored logs)."""
    return fr.daily_signature_summary(_objects(spark, tables_dir))


def stamp_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 120 s broker-time batch and signature: the batch stamp, signature
    and Number in the fixed summary order (message left out)."""
    from faultline.operators.summary import stamp_summary as stamp, summarize, with_batch
    objs = _objects(spark, tables_dir, [f for f in LOG_FIELDS if f != "message"] + ["message"])
    groups = summarize(with_batch(objs, AGGREGATE_INTERVAL_SECONDS), batch=["batch_id"])
    return stamp(groups, AGGREGATE_INTERVAL_SECONDS, with_message=False, with_batch_id=False)


def top_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty signatures with the most exceptions, ties at the cut kept."""
    fields = [*SIGNATURE]
    objs = _objects(spark, tables_dir, fields + ["message"])
    return fr.top_signatures(objs, 20)


def parse_log_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded into log objects with the 16-field log schema."""
    return logs.parse_log_objects(_feed(spark, tables_dir))


def corrupt_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload is not valid JSON, written to their own
    quarantine table (under the session's shared folder) and read back."""
    from faultline.session import run_dir
    from faultline.sources.stores import write_quarantine

    path = run_dir(spark, "quarantine")
    write_quarantine(logs.corrupt_records(_feed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def infer_log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level field names of all log objects with their JSON value kinds."""
    return logs.infer_log_schema(_feed(spark, tables_dir))


def dedup_log_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exactly-once view: one row per delivery position."""
    return feed.dedup_positions(_feed(spark, tables_dir)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: replayed deliveries and producer retries."""
    return feed.duplicate_delivery_report(_feed(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that reached the broker more than ten minutes after their
    event time."""
    objs = _objects(spark, tables_dir, ["log_level", ("event_ts", "timestamp")],
                    kind_fields=[("event_ts", "timestamp")])
    return fr.late_records(objs, 600.0)


def tumbling_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed cut into 120 s broker-time batches, as a stream replays it."""
    return fr.tumbling_batches(_feed(spark, tables_dir), AGGREGATE_INTERVAL_SECONDS)


def log_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and log objects counted per validation problem; the report is
    also written (under the session's shared folder) with each run."""
    from faultline.session import run_dir

    report = fr.log_validation_report(_feed(spark, tables_dir))
    path = run_dir(spark, "validation")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exception_class_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception lines per exception class and UTC day of arrival."""
    return fr.exception_class_daily_counts(
        _objects(spark, tables_dir, ["multi_thread_id", *SIGNATURE[2:]]))


def service_error_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producing service and hour: records, objects, errors, error share."""
    return fr.service_error_rate_hourly(_feed(spark, tables_dir))


def thread_error_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads carrying the most error objects, with distinct traces and share."""
    return fr.thread_error_hotspots(_objects(spark, tables_dir, SIGNATURE))


def log_level_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects per UTC hour and level as written, exposing spelling drift."""
    return fr.log_level_counts_hourly(_objects(spark, tables_dir, ["log_level", "stack_trace_01"]))


def trace_thread_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace: objects, distinct threads and (level, thread) signatures."""
    return fr.trace_thread_spread(_objects(spark, tables_dir, SIGNATURE))


def approx_distinct_signatures_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: objects and an estimate of distinct signatures."""
    return fr.approx_distinct_signatures_daily(_objects(spark, tables_dir, SIGNATURE))


def approx_top_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter signatures holding at least 1% of all log objects."""
    return fr.heavy_signatures(_objects(spark, tables_dir, SIGNATURE), 0.01)


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: p50 / p95 / p99 of the delay from event time to arrival."""
    objs = _objects(spark, tables_dir, [("event_ts", "timestamp")], kind_fields=[("event_ts", "timestamp")])
    return fr.approx_arrival_lag_quantiles(objs)


def approx_affected_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and exception class: estimated distinct users named by failures."""
    return fr.approx_affected_users_daily(_objects(spark, tables_dir, ["message", "stack_trace_01"]))


def signature_first_seen_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signature: first and last batch and the share of batches it is in."""
    return trends.signature_first_seen(_objects(spark, tables_dir, SIGNATURE))


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that differ only in numbers, case or spacing, counted together."""
    return trends.message_templates(_objects(spark, tables_dir, ["message", "stack_trace_01"],
                                             keep=("topic", "partition", "offset", "timestamp", "key")))


def failure_surge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which an exception class stands out from the week before."""
    return trends.failure_surges(_objects(spark, tables_dir, ["stack_trace_01"]), _feed(spark, tables_dir))


def marker_failure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception classes in batches with and without an experiment marker."""
    return trends.marker_failure_impact(_objects(spark, tables_dir, ["stack_trace_01"]),
                                        read_table(spark, tables_dir, "monitor_feed"))


def co_failing_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception classes that fail in the same batches, and how much more often than chance."""
    return trends.co_failing_exceptions(_objects(spark, tables_dir, ["stack_trace_01"]))


def first_failure_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What its service logged just before each failure signature first occurred."""
    return context.first_failure_context(_objects(spark, tables_dir, keep=("topic", "partition", "offset", "timestamp", "key")))
