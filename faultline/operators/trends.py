"""When failures appear, surge and come with experiments, over log objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.functions.text import WHITESPACE_CLASS
from faultline.operators import marker
from faultline.operators.feed_reports import exception_class, strip_ws
from faultline.schema import AGGREGATE_INTERVAL_SECONDS, MARKER, SIGNATURE

#: Hours that a surge is compared with: one week.
BASELINE_HOURS = 168


def signature_first_seen(objects: DataFrame, seconds: int = AGGREGATE_INTERVAL_SECONDS) -> DataFrame:
    """Per signature: its first and last batch of broker time, when they start,
    and the share of all batches with log objects that it appears in."""
    seen = objects.select(*SIGNATURE, tf.batch_id("timestamp", seconds).alias("batch_id")).distinct()
    total = seen.agg(F.count_distinct("batch_id"))
    per = seen.groupBy(*SIGNATURE).agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"), F.count("*").alias("batches"))
    return per.select(*SIGNATURE, "first_batch", "last_batch", tf.batch_start("first_batch", seconds).alias("first_seen"),
                      tf.batch_start("last_batch", seconds).alias("last_seen"), "batches",
                      (F.col("batches") / total.scalar()).alias("batch_share"))


def template(message: Column) -> Column:
    """A message in lower case, white space collapsed and each number as '#'."""
    words = strip_ws(F.regexp_replace(F.lower(message), f"{WHITESPACE_CLASS}+", " "))
    return F.regexp_replace(words, "[0-9]+", "#")


def message_templates(objects: DataFrame) -> DataFrame:
    """Log objects with a message per template: how many, how many without an
    exception line, from how many services (record keys), and since when."""
    return (objects.where(F.col("message").isNotNull()).groupBy(template(F.col("message")).alias("template"))
            .agg(F.count("*").alias("objects"), F.count_if(F.col("stack_trace_01").isNull()).alias("untraced"),
                 F.count_distinct("key").alias("services"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def failure_surges(objects: DataFrame, records: DataFrame, least: int = 3, deviations: float = 3.0) -> DataFrame:
    """Hours in which an exception class occurred at least ``least`` times and
    more than ``deviations`` standard deviations above its mean of the week
    before, in which hours without the class count as 0.

    Hours with less than a week of ``records`` before them are not judged. The
    window runs over one row per class and hour, however many objects it has.
    """
    hourly = (objects.where(F.col("stack_trace_01").isNotNull())
              .groupBy(exception_class(F.col("stack_trace_01")).alias("exception_class"),
                       tf.batch_id("timestamp", 3600).alias("h"))
              .agg(F.count("*").alias("objects")))
    week = Window.partitionBy("exception_class").orderBy("h").rangeBetween(-BASELINE_HOURS, -1)
    total = F.coalesce(F.sum("objects").over(week), F.lit(0))
    squares = F.coalesce(F.sum(F.col("objects") * F.col("objects")).over(week), F.lit(0))
    judged = hourly.select(
        "exception_class", tf.batch_start("h", 3600).alias("hour"), "h", "objects",
        (total / BASELINE_HOURS).alias("baseline_mean"),
        (F.sqrt(BASELINE_HOURS * squares - total * total) / BASELINE_HOURS).alias("baseline_stddev"))
    start = records.agg(F.min(tf.batch_id("timestamp", 3600)))
    return judged.where(
        (F.col("objects") >= least) & (F.col("h") >= start.scalar() + BASELINE_HOURS)
        & (F.col("objects") > F.col("baseline_mean") + deviations * F.col("baseline_stddev"))).drop("h")


def marker_failure_impact(objects: DataFrame, monitor: DataFrame, text: str = MARKER,
                          seconds: int = AGGREGATE_INTERVAL_SECONDS) -> DataFrame:
    """Per exception class: objects for each batch with and without the
    experiment marker in the monitor feed, and the ratio of the two rates.

    Batches are those with log objects. Objects are counted per batch and class
    before the batches are marked, so a hot class is small by then.
    """
    counts = (objects.groupBy(tf.batch_id("timestamp", seconds).alias("batch_id"),
                              exception_class(F.col("stack_trace_01")).alias("exception_class"))
              .agg(F.count("*").alias("n")))
    marked = (monitor.where(marker.matches(F.col("value").cast("string"), text))
              .select(tf.batch_id("timestamp", seconds).alias("batch_id"), F.lit(True).alias("marked")).distinct())
    counts = counts.join(marked, "batch_id", "left").withColumn("marked", F.col("marked").isNotNull())
    batches = counts.select("batch_id", "marked").distinct()
    number = lambda flag: F.nullif(batches.where(F.col("marked") == flag).agg(F.count("*")).scalar(), F.lit(0))
    objects_in = lambda flag: F.sum(F.when(F.col("marked") == flag, F.col("n")).otherwise(0))
    per = (counts.where(F.col("exception_class").isNotNull()).groupBy("exception_class")
           .agg(objects_in(True).alias("marked_objects"), objects_in(False).alias("unmarked_objects")))
    return (per.withColumn("marked_rate", F.col("marked_objects") / number(True))
            .withColumn("unmarked_rate", F.col("unmarked_objects") / number(False))
            .withColumn("lift", F.col("marked_rate") / F.nullif("unmarked_rate", F.lit(0.0))))


def co_failing_exceptions(objects: DataFrame, seconds: int = AGGREGATE_INTERVAL_SECONDS) -> DataFrame:
    """Pairs of exception classes that fail in the same batches: the batches of
    each and of both, and ``lift``, above 1 if they meet more often than chance.

    Pairs are formed of the distinct classes of a batch, of which there are few
    however many failures it has.
    """
    seen = objects.select(tf.batch_id("timestamp", seconds).alias("batch_id"),
                          exception_class(F.col("stack_trace_01")).alias("exception_class")).distinct()
    total = seen.agg(F.count_distinct("batch_id"))
    classes = seen.where(F.col("exception_class").isNotNull())
    per = classes.groupBy("exception_class").agg(F.count("*").alias("n"))
    named = lambda rows, side, *n: rows.select(*[c for c in rows.columns if c not in ("exception_class", "n")],
                                               F.col("exception_class").alias(f"class_{side}"), *(F.col(c).alias(f"batches_{side}") for c in n))
    both = (named(classes, "a").join(named(classes, "b"), "batch_id").where("class_a < class_b")
            .groupBy("class_a", "class_b").agg(F.count("*").alias("batches_both")))
    return (both.join(named(per, "a", "n"), "class_a").join(named(per, "b", "n"), "class_b")
            .select("class_a", "class_b", "batches_a", "batches_b", "batches_both",
                    (F.col("batches_both") * total.scalar() / (F.col("batches_a") * F.col("batches_b"))).alias("lift")))
