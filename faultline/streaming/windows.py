"""Event-time signature counts in tumbling windows with a watermark.

Unlike the broker-time batches of the aggregation job, these windows use the
log object's own event time. Records arriving later than the watermark delay
are dropped by the streaming aggregation, and each window is emitted once,
when the watermark passes its end. A delivery that is replayed within that
delay counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.feed_reports import with_event_time
from faultline.schema import SIGNATURE
from faultline.sources import logs


def event_time_counts(records_stream: DataFrame, window: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """Streaming counts per event-time window and signature: objects and
    exception lines (``Number``)."""
    objs = logs.log_objects(records_stream, [*SIGNATURE, ("event_ts", "timestamp")], dedup=False,
                            kind_fields=[("event_ts", "timestamp")])
    objs = with_event_time(objs).where(F.col("event_time").isNotNull())
    return (objs.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset", "position"])
            .groupBy(F.window("event_time", window).alias("w"), *SIGNATURE)
            .agg(F.count("*").alias("objects"), F.count("stack_trace_01").alias("Number"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *SIGNATURE, "objects", "Number"))


def start_event_time_counts(records_stream: DataFrame, path: str, checkpoint: str,
                            window: str = "10 minutes", delay: str = "30 minutes", available_now: bool = True):
    """Append finished windows to Parquet at ``path``."""
    w = (event_time_counts(records_stream, window, delay).writeStream.outputMode("append")
         .format("parquet").option("path", path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def dropped_as_late(query) -> int:
    """Log objects that the query dropped for being behind the watermark, over
    the micro-batches whose progress it still holds (the last 100 by default)."""
    return sum(state.numRowsDroppedByWatermark for done in query.recentProgress for state in done.stateOperators)
