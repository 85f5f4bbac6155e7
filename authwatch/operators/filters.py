"""Guards applied to parsed failures before anything is logged.

A rejected failure leaves no audit row. The configuration tables are small
by nature (a handful of event codes and exclusion texts); they are folded to
one row or broadcast so the large failure table never shuffles for a guard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.config import LOCAL_MACHINE
from authwatch.operators.normalize import parse_events, quarantine_reasons


def is_local(ip: Column) -> Column:
    return ip == LOCAL_MACHINE


def drop_local(failures: DataFrame) -> DataFrame:
    """Drop failures from ``<local machine>``; loopback addresses stay."""
    return failures.filter(~is_local(F.col("ip")))


def monitored_codes(monitored: DataFrame) -> DataFrame:
    """Event codes listed with ``enabled`` true, one row each."""
    return monitored.filter(F.col("enabled")).select("event_code").distinct()


def keep_monitored(failures: DataFrame, monitored: DataFrame) -> DataFrame:
    """Keep failures whose code is monitored and enabled (broadcast semi join)."""
    return failures.join(F.broadcast(monitored_codes(monitored)), "event_code", "left_semi").select(
        *failures.columns
    )


def exclusion_texts(filters: DataFrame) -> DataFrame:
    """Distinct lower-cased, non-empty exclusion texts."""
    usable = filters.filter(F.col("filter_text").isNotNull() & (F.col("filter_text") != ""))
    return usable.select(F.lower(F.col("filter_text")).alias("_text")).distinct()


def is_excluded(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Add ``_excluded``: the message contains an exclusion text, ignoring case.

    NULL and empty texts match nothing; NULL messages are never excluded.
    The texts are settings that operators type in: they are read once and each is
    sought as it is in the lower-cased message, in batch and on streams.
    """
    texts = [r["_text"] for r in exclusion_texts(filters).collect()]
    # A message with a text also has every text within it.
    texts = sorted(t for t in set(texts) if not any(u in t for u in texts if u != t))
    message = F.lower(F.col("message"))
    found = F.greatest(F.lit(False), F.lit(False), *(message.contains(F.lit(t)) for t in texts))
    return df.withColumn("_excluded", found)


def drop_excluded(failures: DataFrame, filters: DataFrame) -> DataFrame:
    """Drop failures whose message contains an exclusion text, ignoring case."""
    return is_excluded(failures, filters).filter(~F.col("_excluded")).drop("_excluded")


def accept(raw: DataFrame, monitored: DataFrame, filters: DataFrame, mode: str = "legacy") -> DataFrame:
    """Raw events to accepted failures: parse, then the three guards."""
    failures = parse_events(raw, mode)
    return drop_excluded(keep_monitored(drop_local(failures), monitored), filters)


def split_accepted(raw: DataFrame, monitored: DataFrame, filters: DataFrame, mode: str = "legacy"):
    """``(accepted, quarantined)`` from one pass over the raw rows."""
    tagged = quarantine_reasons(raw, monitored, filters, mode)
    accepted = tagged.filter(F.col("reason").isNull()).select(
        "seq", "ts", "event_code", "ip", "user_name", "message"
    )
    quarantined = tagged.filter(F.col("reason").isNotNull()).select("seq", "ts", "event_code", "payload", "reason")
    return accepted, quarantined
