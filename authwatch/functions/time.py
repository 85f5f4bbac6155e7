"""Time literals. All times in this library are UTC instants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime; naive values and texts are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def lit_ts(value: str | datetime) -> Column:
    """Timestamp literal of a UTC instant, independent of the session time zone."""
    return F.lit(instant(value)).cast("timestamp")


def micros_of(value: str | datetime) -> int:
    delta = instant(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
