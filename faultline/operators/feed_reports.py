"""Reports over decoded log objects and raw feed records.

Every report is one declarative plan: a projection of the needed fields,
partial (map-side) aggregation and one shuffle on the report's keys. Hot
signatures, threads or services are absorbed by the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.functions.text import WHITESPACE_CLASS
from faultline.operators.summary import summarize
from faultline.schema import ERROR_LEVELS, FRAMES, LOG_LEVELS, SIGNATURE
from faultline.sources import logs

STAMP_DAY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def strip_ws(c: Column) -> Column:
    """Remove surrounding ASCII white space."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_error_level(level: Column) -> Column:
    """ERROR or FATAL, ignoring case and surrounding white space."""
    return F.upper(strip_ws(level)).isin(*ERROR_LEVELS)


def exception_class(line: Column) -> Column:
    """The exception line up to its first ':', surrounding white space removed."""
    return strip_ws(F.substring_index(line, ":", 1))


def utc_hour(ts: str = "timestamp") -> Column:
    """Broker time truncated to the UTC hour, as ``TIMESTAMP_NTZ``, whatever
    the session time zone."""
    return tf.batch_start(tf.batch_id(ts, 3600), 3600)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def signature_summary(objects: DataFrame) -> DataFrame:
    """Whole-feed signature counts: records, Number and the earliest message."""
    return summarize(objects, records=True).select(*SIGNATURE, "records", "Number", "message")


def daily_signature_summary(objects: DataFrame) -> DataFrame:
    """Per UTC day of broker time and signature: the day's start as the stamp,
    Number and the earliest message."""
    day = F.to_date("timestamp").alias("day")
    groups = summarize(objects, batch=[day])
    return groups.select(
        F.date_format(F.col("day").cast("timestamp_ntz"), STAMP_DAY_FORMAT).alias("date_time"),
        *SIGNATURE, "Number", "message")


def top_signatures(objects: DataFrame, n: int = 20) -> DataFrame:
    """Signatures ranked by Number, keeping every one of rank <= n (ties kept).

    rank = 1 + number of signatures with a larger Number. A signature has
    rank <= n exactly when its Number is at least the n-th largest Number
    (duplicates counted), so the cut is one bounded top-n scalar rather than a
    global window over the whole long tail. Ranks are then read from the
    counts of the at most n distinct Number values above the cut.
    """
    sig = summarize(objects, records=True).where(F.col("Number") > 0).drop("message")
    sig = sig.persist()
    top = sig.orderBy(F.desc("Number")).limit(n)
    cut = scalar(top.agg(F.min("Number")))
    if cut is None:
        return sig.select(*SIGNATURE, "Number", "records", F.lit(1).alias("rank")).limit(0)
    kept = sig.where(F.col("Number") >= cut)
    from pyspark.sql import Window
    hist = kept.groupBy("Number").agg(F.count("*").alias("c"))
    # At most n rows: every value above the cut belongs to one of the top n signatures.
    w = Window.orderBy(F.desc("Number")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("Number", (F.coalesce(F.sum("c").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), "Number").select(*SIGNATURE, "Number", "records", "rank")


def exception_class_daily_counts(objects: DataFrame) -> DataFrame:
    """Per UTC day and exception class: objects, distinct traces and threads."""
    x = objects.where(F.col("stack_trace_01").isNotNull())
    return (x.groupBy(F.to_date("timestamp").alias("day"),
                      exception_class(F.col("stack_trace_01")).alias("exception_class"))
            .agg(F.count("*").alias("objects"),
                 F.count_distinct(F.struct(*FRAMES)).alias("distinct_traces"),
                 F.count_distinct("multi_thread_id").alias("distinct_threads")))


def service_error_rate_hourly(records: DataFrame) -> DataFrame:
    """Per producing service (record key) and UTC hour of arrival: distinct
    records, log objects, error objects and the error share.

    Counting happens per record on the object array, so records without
    objects still count and no explode is needed.
    """
    from faultline.sources.feed import dedup_positions

    rec = logs.classify(records.select("key", "value", "topic", "partition", "offset", "timestamp"))
    rec = rec.select("key", "topic", "partition", "offset", "timestamp",
                     logs.object_array(["log_level"]).alias("objs"))
    rec = dedup_positions(rec)
    n_obj = F.coalesce(F.size("objs"), F.lit(0))
    n_obj = F.when(n_obj < 0, F.lit(0)).otherwise(n_obj)
    n_err = F.coalesce(F.size(F.filter("objs", lambda o: is_error_level(o["log_level"]))), F.lit(0))
    n_err = F.when(n_err < 0, F.lit(0)).otherwise(n_err)
    out = (rec.groupBy(F.col("key").cast("string").alias("service"),
                       utc_hour().alias("hour"))
           .agg(F.count("*").alias("records"),
                F.sum(n_obj).cast("bigint").alias("objects"),
                F.sum(n_err).cast("bigint").alias("error_objects")))
    return out.withColumn(
        "error_share",
        F.when(F.col("objects") > 0, F.col("error_objects") / F.col("objects")))


def thread_error_hotspots(objects: DataFrame) -> DataFrame:
    """Per thread with errors: error objects, distinct traces and its share of
    all error objects in the feed."""
    err = objects.where(is_error_level(F.col("log_level")))
    per = (err.groupBy("multi_thread_id")
           .agg(F.count("*").alias("error_objects"),
                F.count_distinct(F.struct(*FRAMES)).alias("distinct_traces")))
    per = per.persist()
    total = scalar(per.agg(F.sum("error_objects"))) or 0
    return per.withColumn("share", F.col("error_objects") / F.lit(float(total) if total else None))


def log_level_counts_hourly(objects: DataFrame) -> DataFrame:
    """Per UTC hour of arrival and level exactly as written: objects and those
    with an exception line."""
    return (objects.groupBy(utc_hour().alias("hour"), "log_level")
            .agg(F.count("*").alias("objects"), F.count("stack_trace_01").alias("with_trace")))


def trace_thread_spread(objects: DataFrame) -> DataFrame:
    """Per trace (13 frames, NULLs equal) with an exception line: objects,
    distinct threads and distinct (level, thread) signatures."""
    x = objects.where(F.col("stack_trace_01").isNotNull())
    return (x.groupBy(*FRAMES)
            .agg(F.count("*").alias("objects"),
                 F.count_distinct("multi_thread_id").alias("threads"),
                 F.count_distinct(F.struct("log_level", "multi_thread_id")).alias("signatures")))


def with_event_time(objects: DataFrame) -> DataFrame:
    """Add ``event_time`` (instant) and ``lag_seconds`` (broker time minus
    event time) from the object's ``timestamp`` field and its JSON kind."""
    et = tf.event_time(F.col("event_ts"), F.col("event_ts__kind"))
    broker_us = tf.epoch_micros("timestamp")
    return (objects.withColumn("event_time", et)
            .withColumn("lag_seconds", (broker_us - tf.event_micros("event_time")) / F.lit(1_000_000.0)))


def late_records(objects_with_time: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Objects that reached the broker more than ``threshold_seconds`` after
    their own event time."""
    return (with_event_time(objects_with_time)
            .where(F.col("lag_seconds") > threshold_seconds)
            .select("topic", "partition", "offset", "position", "event_time", "lag_seconds", "log_level"))


def tumbling_batches(records: DataFrame, seconds: int) -> DataFrame:
    """Non-overlapping ``seconds`` intervals of broker time that hold records."""
    return (records.withColumn("batch_id", tf.batch_id("timestamp", seconds))
            .groupBy("batch_id")
            .agg(F.count("*").alias("records"),
                 F.count_distinct(F.struct("topic", "partition", "offset")).alias("distinct_positions"),
                 F.min("timestamp").alias("first_offset_time"),
                 F.max("timestamp").alias("last_offset_time"))
            .select("batch_id", tf.batch_start("batch_id", seconds).alias("batch_start"),
                    "records", "distinct_positions", "first_offset_time", "last_offset_time"))


VALIDATION_PROBLEMS = [
    "null_value", "empty", "blank", "corrupt", "array_record", "scalar_in_array",
    "missing_level", "noncanonical_level", "nonstring_thread", "missing_exception_line",
    "frames_beyond_13",
]


def log_validation_report(records: DataFrame) -> DataFrame:
    """Counts of records and log objects per validation problem, zero counts
    included. One pass: per-record counts are summed in a single global
    aggregate that is partial per task."""
    rec = logs.classify(records.select("value"))
    elements = F.expr("CASE kind WHEN 'array' THEN CAST(parsed AS array<variant>) END")
    n_scalar = F.size(F.filter(elements, lambda e: ~F.schema_of_variant(e).startswith("OBJECT")))
    objs = logs.object_array(["log_level", "stack_trace_01"], keep_variant=True, kind_fields=["multi_thread_id"])

    def per_object(pred) -> Column:
        n = F.size(F.filter("objs", pred))
        return F.when(n < 0, F.lit(0)).otherwise(n)

    def number(key: Column) -> Column:
        n = F.regexp_extract(key, "([0-9]+)$", 1)
        return F.coalesce(n.try_cast("int"), F.lit(2**31 - 1))  # too long for an int: beyond any frame

    def frame_numbers(o: Column) -> Column:
        keys = F.map_keys(o["obj"].cast("map<string,variant>"))
        frames = F.filter(keys, lambda k: k.rlike("^stack_trace_[0-9]+$"))
        return F.transform(frames, lambda k: number(k))

    def later_frame_set(o: Column) -> Column:
        m = o["obj"].cast("map<string,variant>")
        keys = F.filter(F.map_keys(m), lambda k: k.rlike("^stack_trace_[0-9]+$")
                        & (number(k) > 1))
        return F.exists(keys, lambda k: ~F.is_variant_null(m[k]))

    def level(o: Column) -> Column:
        return o["log_level"]

    def canon(o: Column) -> Column:
        return F.upper(strip_ws(level(o)))

    x = rec.select(
        "kind", objs.alias("objs"),
        F.when(F.col("kind") == "array", n_scalar).otherwise(F.lit(0)).alias("scalar_in_array"),
    )
    counts = [
        F.count_if(F.col("kind") == k).alias(k) for k in ["null_value", "empty", "blank", "corrupt"]
    ] + [
        F.count_if(F.col("kind") == "array").alias("array_record"),
        F.sum("scalar_in_array").alias("scalar_in_array"),
        F.sum(per_object(lambda o: level(o).isNull())).alias("missing_level"),
        F.sum(per_object(lambda o: ~level(o).isin(*LOG_LEVELS) & canon(o).isin(*LOG_LEVELS))).alias("noncanonical_level"),
        F.sum(per_object(lambda o: o["multi_thread_id__kind"].isNotNull()
                         & ~o["multi_thread_id__kind"].isin("string", "null"))).alias("nonstring_thread"),
        F.sum(per_object(lambda o: o["stack_trace_01"].isNull() & later_frame_set(o))).alias("missing_exception_line"),
        F.sum(per_object(lambda o: F.exists(frame_numbers(o), lambda n: n > 13))).alias("frames_beyond_13"),
    ]
    one = x.agg(*counts)
    stack = ", ".join(f"'{p}', CAST(coalesce(`{p}`, 0) AS bigint)" for p in VALIDATION_PROBLEMS)
    return one.selectExpr(f"stack({len(VALIDATION_PROBLEMS)}, {stack}) AS (problem, count)")


def approx_distinct_signatures_daily(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact objects and a HyperLogLog++ estimate of distinct
    signatures (relative standard deviation ``rsd``)."""
    return (objects.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("objects"),
                 F.approx_count_distinct(F.struct(*SIGNATURE), rsd).alias("est_signatures")))


def heavy_signatures(objects: DataFrame, share: float = 0.01) -> DataFrame:
    """Signatures holding about ``share`` of all objects, with estimated counts.

    One pass with a frequent-items sketch of bounded size. Every signature of
    at least ``share`` appears and none of less than half of it: the cut lies
    between, farther from both than the sketch errs.
    """
    most = int(2 / share)  # no more signatures can hold half of the share
    signature = F.to_json(F.struct(*SIGNATURE), {"ignoreNullFields": "false"})
    top = objects.select(signature.alias("s")).agg(
        F.expr(f"approx_top_k(s, {most}, {100 * most})").alias("top"), F.count("*").alias("n"))
    rows = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.75 * share * F.col("n"))
    fields = F.from_json("t.item", ", ".join(f"`{c}` string" for c in SIGNATURE))
    return rows.select(fields.alias("f"), F.col("t.count").alias("est_objects")).select("f.*", "est_objects")


def approx_number_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per log level over distinct summary rows: exact row count and
    approximate p50 / p90 / p99 of Number (rank error <= 1/accuracy)."""
    q = F.percentile_approx("Number", [0.5, 0.9, 0.99], accuracy)
    return (summary.distinct().groupBy("log_level")
            .agg(F.count("*").alias("rows"), q.alias("q"))
            .select("log_level", "rows", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_arrival_lag_quantiles(objects_with_time: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: objects with an event time and approximate p50 / p95 / p99 of
    the arrival lag in seconds."""
    x = with_event_time(objects_with_time).where(F.col("event_time").isNotNull())
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return (x.groupBy("topic").agg(F.count("*").alias("objects_with_time"), q.alias("q"))
            .select("topic", "objects_with_time",
                    *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]))


def approx_affected_users_daily(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and exception class: failing objects naming a user
    ('for user <digits>', any case) and an estimate of distinct users."""
    user = F.regexp_extract("message", r"(?i)for user ([0-9]+)", 1)
    x = objects.where(F.col("stack_trace_01").isNotNull() & (user != "")).withColumn("user_id", user)
    return (x.groupBy(F.to_date("timestamp").alias("day"),
                      exception_class(F.col("stack_trace_01")).alias("exception_class"))
            .agg(F.count("*").alias("objects"),
                 F.approx_count_distinct("user_id", rsd).alias("est_users")))
