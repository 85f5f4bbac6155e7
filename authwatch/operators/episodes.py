"""Failure episodes: runs of an address's failures with no quiet gap longer than the reset time.

Windows partitioned by address alone put a flooding address in one task. The
episode numbering here is computed in two levels instead: failures are cut
into (address, day) chunks, gaps and running counts are computed within each
chunk, and chunk-level facts (first/last time, number of episode starts,
row count) are carried across chunks on a small table with one row per
(address, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _chunk(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def failure_episodes(failures: DataFrame, reset_minutes: Column) -> DataFrame:
    """Number each address's failures into episodes, with a running count.

    A new episode starts at an address's first failure and whenever the gap
    from the previous failure exceeds ``reset_minutes`` (an equal gap stays).
    Adds ``episode`` (from 1 per address) and ``running_count`` (position in
    the episode from 1). Order is ``ts`` then ``seq``; repeated rows count.
    """
    reset_us = reset_minutes.cast("long") * F.lit(60_000_000)
    rows = failures.withColumn("_chunk", _chunk(F.col("ts"))).withColumn("_t", F.unix_micros(F.col("ts")))
    rows = rows.withColumn("_reset_us", reset_us).repartition("ip", "_chunk")

    in_chunk = Window.partitionBy("ip", "_chunk").orderBy("_t", "seq")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_chunk)).withColumn("_pos", F.row_number().over(in_chunk))

    chunks = rows.groupBy("ip", "_chunk").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    by_address = Window.partitionBy("ip").orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(by_address)).withColumn(
        "_rows_before", F.coalesce(F.sum("_n").over(by_address.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rows = rows.join(chunks.select("ip", "_chunk", "_prev_last", "_rows_before"), ["ip", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    rows = rows.withColumn(
        "_start", F.when(prev.isNull() | ((F.col("_t") - prev) > F.col("_reset_us")), 1).otherwise(0)
    )

    # Episode starts per chunk, and the position of the last start in each chunk. Copies of a failure
    # keep the places that they got above; time and seq alone could order them otherwise here.
    until = Window.partitionBy("ip", "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_starts_in", F.sum("_start").over(until))
    rows = rows.withColumn(
        "_last_start_pos",
        F.max(F.when(F.col("_start") == 1, F.col("_pos"))).over(until),
    )
    starts = rows.groupBy("ip", "_chunk").agg(
        F.sum("_start").alias("_s"),
        F.max(F.when(F.col("_start") == 1, F.col("_rows_before") + F.col("_pos"))).alias("_abs_last_start"),
    )
    starts = starts.withColumn(
        "_starts_before", F.coalesce(F.sum("_s").over(by_address.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn(
        "_carry_start", F.max("_abs_last_start").over(by_address.rowsBetween(Window.unboundedPreceding, -1))
    )
    rows = rows.join(starts.select("ip", "_chunk", "_starts_before", "_carry_start"), ["ip", "_chunk"])
    absolute = F.col("_rows_before") + F.col("_pos")
    episode_start = F.when(
        F.col("_last_start_pos").isNotNull(), F.col("_rows_before") + F.col("_last_start_pos")
    ).otherwise(F.col("_carry_start"))
    out = rows.withColumn("episode", (F.col("_starts_before") + F.col("_starts_in")).cast("long")).withColumn(
        "running_count", (absolute - episode_start + 1).cast("long")
    )
    return out.drop(
        "_chunk", "_t", "_reset_us", "_prev", "_pos", "_prev_last", "_rows_before", "_start", "_starts_in",
        "_last_start_pos", "_starts_before", "_carry_start",
    )


def attack_episodes(episodes: DataFrame, threshold: Column) -> DataFrame:
    """One row per (address, episode): span, size, distinct users, threshold reached."""
    agg = episodes.groupBy("ip", "episode").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("user_name").alias("distinct_users"),
    )
    return agg.withColumn("reached_threshold", F.col("failures") >= threshold)


def peak_hourly(failures: DataFrame, minimum: int = 100) -> DataFrame:
    """Addresses whose failures within some trailing hour reach ``minimum``.

    For each failure, the count of the same address's failures in
    ``[ts - 60 min, ts]``. A failure adds one at its time and takes it away just
    after an hour, so the count is a running sum, linear in the failures. Sums
    run per (address, hour): a failure counts in its own hour and, as context,
    in the next one, in which it also ends.
    """
    hour = 3_600_000_000
    rows = failures.select("ip", F.unix_micros("ts").alias("_t"))
    bucket = F.floor(F.col("_t") / F.lit(hour)).cast("long")
    own = F.struct(bucket.alias("home"), F.col("_t").alias("t"), F.lit(1).alias("step"), F.lit(True).alias("own"))
    begun = F.struct((bucket + 1).alias("home"), F.col("_t").alias("t"), F.lit(1).alias("step"), F.lit(False).alias("own"))
    ended = F.struct(
        (bucket + 1).alias("home"), (F.col("_t") + hour + 1).alias("t"), F.lit(-1).alias("step"), F.lit(False).alias("own")
    )
    steps = rows.select("ip", F.inline(F.array(own, begun, ended)))
    running = F.sum("step").over(Window.partitionBy("ip", "home").orderBy("t"))
    counted = steps.withColumn("_n", running).filter("own").select("ip", F.col("t").alias("_t"), "_n")
    per_ip = counted.groupBy("ip").agg(
        F.max("_n").alias("peak_hourly"),
        F.min_by("_t", F.struct(-F.col("_n"), F.col("_t"))).alias("_peak_t"),
    )
    return per_ip.filter(F.col("peak_hourly") >= minimum).select(
        "ip", F.col("peak_hourly").cast("long").alias("peak_hourly"), F.timestamp_micros("_peak_t").alias("peak_at")
    )
