"""Time helpers that never depend on the session time zone.

All instants are ``TIMESTAMP_NTZ`` holding UTC wall-clock time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_EPOCH = "1970-01-01 00:00:00"


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; foldable, so it reaches parquet filters."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise an instant argument to a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    return micros_between(ntz(_EPOCH), ts)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 with the microsecond fraction kept."""
    return epoch_micros(ts) / F.lit(1e6)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("int")
