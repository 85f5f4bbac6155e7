"""Audit-log operators: statistics, retention, incremental upkeep, archive layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.time import utc_date
from authwatch.config import BLOCKED, IGNORED, LOGIN_FAILURE, RESET_COUNTER, UNBLOCK

STAT_COLUMNS = ("blocks", "unblocks", "login_failures", "ignores", "counter_resets", "total")
_BY_ACTION = ((BLOCKED, "blocks"), (UNBLOCK, "unblocks"), (LOGIN_FAILURE, "login_failures"), (IGNORED, "ignores"), (RESET_COUNTER, "counter_resets"))


def stat_counts(audit: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per-address counts of each action and of all rows (optionally signed)."""
    weight = sign if sign is not None else F.lit(1)
    aggs = [F.sum(F.when(F.col("action") == a, weight).otherwise(0)).cast("long").alias(name) for a, name in _BY_ACTION]
    aggs.append(F.sum(weight).cast("long").alias("total"))
    return audit.groupBy("ip").agg(*aggs)


def client_stats(audit: DataFrame) -> DataFrame:
    """Per-address counts of blocks, unblocks, failures, ignores, resets and rows."""
    return stat_counts(audit)


def retained(audit: DataFrame, at: Column, retention_days: Column) -> Column:
    """Rows kept by retention at ``at``: NULL time, retention off, or ``ts >= at - days``."""
    return F.col("ts").isNull() | retention_days.isNull() | (F.col("ts") >= F.timestamp_add("DAY", -retention_days, at))


def apply_retention(audit: DataFrame, settings: DataFrame, at: Column) -> DataFrame:
    """Audit rows retained at ``at`` (``settings`` is the one-row effective policy)."""
    cols = audit.columns
    joined = audit.crossJoin(F.broadcast(settings.select("retention_days")))
    return joined.filter(retained(joined, at, F.col("retention_days"))).select(*cols)


def refresh_stats(stats: DataFrame, added: DataFrame, purged: DataFrame) -> DataFrame:
    """Update stored statistics with added and purged audit rows, without a rescan.

    Signed per-address deltas are aggregated map-side and unioned with the
    stored rows; addresses with no rows left disappear.
    """
    deltas = stat_counts(added).unionByName(stat_counts(purged, F.lit(-1)))
    merged = stats.select("ip", *STAT_COLUMNS).unionByName(deltas)
    summed = merged.groupBy("ip").agg(*[F.sum(c).cast("long").alias(c) for c in STAT_COLUMNS])
    return summed.filter(F.col("total") > 0)


def with_log_date(audit: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC date of ``ts`` (NULL when ``ts`` is NULL)."""
    return audit.withColumn("log_date", utc_date(F.col("ts")))
