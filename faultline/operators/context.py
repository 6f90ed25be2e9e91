"""What a service logged just before a failure first occurred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import time as tf
from faultline.operators.summary import ARRIVAL_ORDER
from faultline.schema import SIGNATURE


def _before(column: str, count: int, keys: list[str], order: list[str]) -> Column:
    """The last ``count`` values of ``column`` that are not NULL, oldest first."""
    window = f"(PARTITION BY {', '.join(f'`{k}`' for k in keys)} ORDER BY {', '.join(f'`{o}`' for o in order)})"
    return F.array_compact(F.array(*[F.expr(f"lag({column}, {k}) IGNORE NULLS OVER {window}") for k in range(count, 0, -1)]))


def first_failure_context(objects: DataFrame, count: int = 5, seconds: int = 60) -> DataFrame:
    """Per signature with an exception line: service, time and message of its
    first object, and ``context``, the last ``count`` messages that the service
    logged before it. Objects without a message are passed over there, and
    those without a record key form one service.

    A busy service may hold a large part of the feed, so objects are ordered
    only within ``seconds`` of a service. What a first failure lacks there comes
    from the last ``count`` messages of each earlier such interval.
    """
    parts = ["key", "batch_id"]
    placed = objects.withColumn("batch_id", tf.batch_id("timestamp", seconds))
    firsts = (placed.withColumn("near", _before("message", count, parts, ARRIVAL_ORDER))
              .where(F.col("stack_trace_01").isNotNull())
              .withColumn("nth", F.row_number().over(Window.partitionBy(*SIGNATURE).orderBy(*ARRIVAL_ORDER)))
              .where("nth = 1").withColumn("is_last", F.lit(False)))
    latest = Window.partitionBy(*parts).orderBy(*[F.desc(c) for c in ARRIVAL_ORDER])
    last = (placed.where(F.col("message").isNotNull()).withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= count)
            .select(*parts, *ARRIVAL_ORDER, F.col("message").alias("last_message"), F.lit(True).alias("is_last")))
    # First failures stand before the messages of their own interval, and so see those of earlier ones only.
    both = firsts.unionByName(last, allowMissingColumns=True).withColumn(
        "earlier", _before("last_message", count, ["key"], ["batch_id", "is_last", *ARRIVAL_ORDER]))
    context = F.concat("earlier", "near")
    return both.where(~F.col("is_last")).select(
        *SIGNATURE, F.col("key").cast("string").alias("service"), F.col("timestamp").alias("failed_at"), "message",
        F.slice(context, F.greatest(F.size(context) - (count - 1), F.lit(1)), count).alias("context"))
