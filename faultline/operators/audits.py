"""Checks of the summary store and the alert outbox bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.time import seconds_between, stamp_to_ntz
from faultline.operators.feed_reports import strip_ws
from faultline.schema import DETECTORS, FRAMES, MIN_FREQUENT_COUNT
from faultline.sources.outbox import CONTENT

INTEGRITY_CHECKS = [
    "repeated_row", "multi_stamp_batch", "bad_date_time", "frame_gap",
    "count_without_exception", "negative_number",
]
STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def frame_gap(frames=FRAMES):
    """Some frame is NULL while a later one is set."""
    conds = [F.col(frames[j]).isNull() & F.coalesce(*[F.col(c) for c in frames[j + 1:]]).isNotNull()
             for j in range(len(frames) - 1)]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def summary_integrity_check(summary: DataFrame) -> DataFrame:
    """Rows failing each check, zero counts included."""
    cols = summary.columns
    repeated = summary.groupBy(*cols).agg(F.count("*").alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_row"))
    stamps = summary.groupBy("batch_id").agg(
        F.count_distinct("date_time").alias("s"), F.count("*").alias("c")).agg(
        F.coalesce(F.sum(F.when(F.col("s") > 1, F.col("c"))), F.lit(0)).alias("multi_stamp_batch"))
    valid = F.col("date_time").rlike(STAMP_PATTERN) & stamp_to_ntz("date_time").isNotNull()
    per_row = summary.agg(
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("bad_date_time"),
        F.count_if(frame_gap()).alias("frame_gap"),
        F.count_if((F.col("Number") > 0) & F.col("stack_trace_01").isNull()).alias("count_without_exception"),
        F.count_if(F.col("Number") < 0).alias("negative_number"))
    one = repeated.withColumn("_j", F.lit(1)).join(stamps.withColumn("_j", F.lit(1)), "_j") \
        .join(per_row.withColumn("_j", F.lit(1)), "_j")
    stack = ", ".join(f"'{c}', CAST(`{c}` AS bigint)" for c in INTEGRITY_CHECKS)
    return one.selectExpr(f"stack({len(INTEGRITY_CHECKS)}, {stack}) AS (check, failing_rows)")


def _batch_sets(outbox: DataFrame) -> DataFrame:
    return outbox.select(
        "detector", "message", "batch_ids",
        F.array_sort(F.array_distinct(F.filter("batch_ids", lambda x: x.isNotNull()))).alias("batch_set"))


def outbox_consumption_audit(outbox: DataFrame, summary: DataFrame, detectors=DETECTORS) -> DataFrame:
    """Per detector: batches consumed, consumed by two or more distinct
    digests, never consumed, legacy rows without batch ids, and consumed ids
    unknown to the store."""
    spark = outbox.sparkSession
    dets = spark.createDataFrame([(d,) for d in detectors], "detector string")
    sets = _batch_sets(outbox.where(F.col("detector").isin(*detectors)))
    ids = sets.select("detector", "message", "batch_set", F.explode("batch_set").alias("batch_id"))
    consumed = ids.select("detector", "batch_id").distinct()
    store = summary.select("batch_id").distinct()
    multi = (ids.select("detector", "batch_id", "message", "batch_set").distinct()
             .groupBy("detector", "batch_id").agg(F.count("*").alias("n"))
             .where(F.col("n") >= 2).groupBy("detector").agg(F.count("*").alias("multiply_consumed")))
    n_consumed = consumed.groupBy("detector").agg(F.count("*").alias("consumed"))
    unknown = (consumed.join(store, "batch_id", "left_anti")
               .groupBy("detector").agg(F.count("*").alias("unknown_ids")))
    never = None
    for d in detectors:
        part = (store.join(consumed.where(F.col("detector") == d).select("batch_id"), "batch_id", "left_anti")
                .agg(F.count("*").alias("never_consumed")).select(F.lit(d).alias("detector"), "never_consumed"))
        never = part if never is None else never.unionByName(part)
    nulls = (outbox.where(F.col("batch_ids").isNull()).groupBy("detector")
             .agg(F.count("*").alias("null_batch_rows")))
    out = dets
    for part in (n_consumed, multi, never, nulls, unknown):
        out = out.join(part, "detector", "left")
    cols = ["consumed", "multiply_consumed", "never_consumed", "null_batch_rows", "unknown_ids"]
    return out.fillna(0, cols).select("detector", *[F.col(c).cast("bigint") for c in cols])


def duplicate_alerts(outbox: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Pairs of alerts identical in detector, recipient, body, item count and
    batches (NULL equal to NULL, list order mattering) sent within
    ``within_seconds`` of each other.

    A band join: each alert is keyed by its content hash and time bucket of
    ``within_seconds``; its partner candidates come from the same and the two
    neighbouring buckets, so only alerts close in time are ever paired.
    """
    key = F.sha2(F.to_json(F.struct(*CONTENT)), 256)
    bucket = F.floor(F.unix_micros(F.col("sent_at").cast("timestamp")) / F.lit(within_seconds * 1_000_000))
    base = outbox.select("alert_id", *CONTENT, "sent_at", key.alias("k"), bucket.cast("bigint").alias("b"))
    a = base.alias("a")
    b = base.select("*", F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("nb")).alias("b")
    cond = [F.col("a.k") == F.col("b.k"), F.col("a.b") == F.col("b.nb"), F.col("a.alert_id") < F.col("b.alert_id")]
    cond += [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in CONTENT]
    gap = seconds_between(F.col("a.sent_at"), F.col("b.sent_at"))
    return (a.join(b, cond)
            .where(F.abs(gap) <= within_seconds)
            .select(F.col("a.alert_id").alias("first_alert_id"), F.col("b.alert_id").alias("repeat_alert_id"),
                    F.col("a.detector").alias("detector"), F.col("a.endpoint").alias("endpoint"),
                    gap.alias("gap_seconds")))


def alert_latency(summary: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per detector and stored batch that some alert listed: first send time
    and the wait from the batch stamp, in seconds."""
    batches = summary.groupBy("batch_id").agg(F.min(stamp_to_ntz("date_time")).alias("batch_time"))
    listed = (outbox.where(F.col("batch_ids").isNotNull())
              .select("detector", "sent_at", F.explode("batch_ids").alias("batch_id"))
              .where(F.col("batch_id").isNotNull())
              .groupBy("detector", "batch_id").agg(F.min("sent_at").alias("first_sent_at")))
    return (listed.join(batches, "batch_id")
            .select("detector", "batch_id", "first_sent_at",
                    seconds_between(F.col("batch_time"), F.col("first_sent_at")).alias("latency_seconds")))


def batch_triage_status(summary: DataFrame, outbox: DataFrame, min_count: int = 3) -> DataFrame:
    """Per stored batch: distinct rows, frequent and rare rows, and for each
    detector whether an alert consumed it and when the first one was sent."""
    rows = summary.distinct().groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("Number") >= min_count).alias("frequent"),
        F.count_if(F.col("Number") < min_count).alias("rare"))
    listed = (outbox.where(F.col("batch_ids").isNotNull())
              .select("detector", "sent_at", F.explode("batch_ids").alias("batch_id"))
              .where(F.col("batch_id").isNotNull())
              .groupBy("batch_id").agg(
                  F.min(F.when(F.col("detector") == "triage", F.col("sent_at"))).alias("triage_first_sent_at"),
                  F.min(F.when(F.col("detector") == "outliers", F.col("sent_at"))).alias("outliers_first_sent_at")))
    return (rows.join(listed, "batch_id", "left")
            .select("batch_id", "rows", "frequent", "rare",
                    F.col("triage_first_sent_at").isNotNull().alias("triaged"),
                    F.col("outliers_first_sent_at").isNotNull().alias("outlier_checked"),
                    "triage_first_sent_at", "outliers_first_sent_at"))


def alert_recipient_fanout(outbox: DataFrame, targets: DataFrame) -> DataFrame:
    """Per digest (detector, body, set of batches): the recipients it reached,
    the active ones of that time that it missed, and those switched off.

    A recipient is ``protocol:endpoint`` with the endpoint trimmed and in lower
    case. The targets of a detector are a short configured list.
    """
    recipient = F.concat("protocol", F.lit(":"), F.lower(strip_ws(F.col("endpoint"))))
    batch_set = F.array_sort(F.array_distinct(F.filter("batch_ids", lambda b: b.isNotNull())))
    digests = outbox.groupBy("detector", "message", batch_set.alias("batch_ids")).agg(
        F.min("alert_id").alias("first_alert_id"), F.min("sent_at").alias("first_sent_at"),
        F.count("*").alias("deliveries"), F.array_sort(F.collect_set(recipient)).alias("reached"))
    known = (targets.groupBy("detector", recipient.alias("r")).agg(F.min(F.when(F.col("active"), F.col("added_at"))).alias("since"),
                                                                  F.max(F.coalesce("active", F.lit(False))).alias("active"))
             .where("r IS NOT NULL").groupBy("detector").agg(F.array_sort(F.collect_list(F.struct("r", "since", "active"))).alias("known")))
    names = lambda rule: F.coalesce(F.transform(F.filter("known", rule), lambda t: t["r"]), F.array().cast("array<string>"))
    return digests.join(known, "detector", "left").select(
        "first_alert_id", "detector", "message", "batch_ids", "first_sent_at", "deliveries", "reached",
        names(lambda t: (t["since"] <= F.col("first_sent_at")) & ~F.array_contains("reached", t["r"])).alias("missed"),
        names(lambda t: ~t["active"]).alias("inactive"))


def alert_completeness(outbox: DataFrame, summary: DataFrame, min_count: int = MIN_FREQUENT_COUNT) -> DataFrame:
    """Per triage digest (body and set of batches): the items it states and
    lists, and the frequent failures of its batches that its body does not name.

    A failure is named if its exception line occurs in the body. Bodies are long,
    so each is held against the distinct exception lines of its batches, and
    joined to those alone.
    """
    batch_set = F.array_sort(F.array_distinct(F.filter("batch_ids", lambda b: b.isNotNull())))
    digests = (outbox.where((F.col("detector") == "triage") & F.col("batch_ids").isNotNull())
               .groupBy("message", batch_set.alias("batch_ids"))
               .agg(F.min(F.struct("alert_id", "n_items")).alias("first"))
               .select(F.col("first.alert_id").alias("first_alert_id"), F.col("first.n_items").alias("stated_items"), "message", "batch_ids"))
    frequent = summary.distinct().where(F.col("Number") >= min_count).select("batch_id", "stack_trace_01")
    lines = (digests.select("first_alert_id", F.explode("batch_ids").alias("batch_id")).join(frequent, "batch_id")
             .groupBy("first_alert_id", "stack_trace_01").agg(F.count("*").alias("n")))
    unnamed = ~F.coalesce(F.contains("message", "stack_trace_01"), F.lit(False))
    found = lines.join(digests.select("first_alert_id", "message"), "first_alert_id").groupBy("first_alert_id").agg(
        F.sum("n").alias("frequent_failures"), F.sum(F.when(unnamed, F.col("n")).otherwise(0)).alias("unnamed_failures"),
        F.array_sort(F.collect_set(F.when(unnamed, F.col("stack_trace_01")))).alias("unnamed_exceptions"))
    listed = F.size(F.split("message", r"\r\r\[", -1)) - 1
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return digests.join(found, "first_alert_id", "left").select(
        "first_alert_id", "stated_items", F.coalesce(listed, F.lit(0)).cast("bigint").alias("listed_items"), number("frequent_failures"),
        number("unnamed_failures"), F.coalesce("unnamed_exceptions", F.array().cast("array<string>")).alias("unnamed_exceptions"))
