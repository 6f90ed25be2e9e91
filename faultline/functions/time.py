"""Time helpers: broker-time batching, batch stamps and event-time parsing.

Broker timestamps are ``TIMESTAMP_NTZ`` values that hold UTC wall-clock time;
all arithmetic here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(col) -> Column:
    """Microseconds since the epoch of a UTC ``TIMESTAMP_NTZ`` column."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(col))


def batch_id(col, seconds: int) -> Column:
    """Number of the ``seconds``-long interval, aligned to the epoch, holding the time."""
    return F.floor(epoch_micros(col) / F.lit(seconds * 1_000_000)).cast("bigint")


def batch_start(batch, seconds: int) -> Column:
    """Start of interval ``batch`` as a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _col(batch) * F.lit(seconds), F.expr(_EPOCH_NTZ))


def stamp(col) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text."""
    return F.date_format(_col(col), STAMP_FORMAT)


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds for two UTC ``TIMESTAMP_NTZ`` columns."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def stamp_to_ntz(col) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss.SSS`` stamp; NULL when malformed."""
    return F.try_to_timestamp(_col(col), F.lit(STAMP_FORMAT)).cast("timestamp_ntz")


def event_time(value: Column, kind: Column) -> Column:
    """Event time of a log object's ``timestamp`` field as an instant.

    ``value`` is the field as text and ``kind`` its JSON kind. ISO-8601 text
    ending in ``Z`` or a ``+hh:mm`` offset is that instant; a JSON number is
    epoch milliseconds; anything else is NULL.
    """
    iso = F.when(
        value.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"),
        value.try_cast("timestamp"),
    )
    millis = F.when(kind == F.lit("number"), F.timestamp_millis(value.try_cast("decimal(38,3)").cast("bigint")))
    return F.coalesce(millis, iso)


def event_micros(col) -> Column:
    """Microseconds since the epoch of an instant (``TIMESTAMP``) column."""
    return F.unix_micros(_col(col))
