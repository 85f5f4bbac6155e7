"""Set-based steps on a client-state snapshot, for periodic (non-replay) operation.

A snapshot has one row per address: ``ip, last_failure_at, unblock_at,
reset_at, failures, blocked, rule_name``. Each step returns a new snapshot
(or the rows it produces); nothing is updated in place. Addresses are
matched on their trimmed, lower-cased text and the stored text is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import RESET_COUNTER, RULE_GROUP, UNBLOCK
from authwatch.functions.text import norm_ip, utrim

STATE_COLUMNS = ["ip", "last_failure_at", "unblock_at", "reset_at", "failures", "blocked", "rule_name"]


def rule_name(ip: Column) -> Column:
    return F.concat(F.lit(RULE_GROUP + " - "), ip)


def blocked_clients(state: DataFrame) -> DataFrame:
    """Blocked clients with every state column except the flag."""
    return state.filter(F.col("blocked")).drop("blocked")


def count_failures(state: DataFrame, failures: DataFrame, reset_minutes: Column) -> DataFrame:
    """Merge a batch of failures: add counts, advance the last failure, move the reset time.

    The batch is pre-aggregated per address (count, latest time) before the
    full outer join with the snapshot, so the join moves one row per address.
    Nothing expires here, even overdue counters.
    """
    batch = failures.groupBy(F.col("ip").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_m")
    )
    keyed = state.withColumn("_key", norm_ip(F.col("ip")))
    joined = keyed.join(batch, "_key", "full_outer")
    tracked = F.col("ip").isNotNull()
    hit = F.col("_n").isNotNull()
    reset = F.timestamp_add("MINUTE", reset_minutes, F.col("_m"))
    return joined.select(
        F.coalesce(F.col("ip"), F.col("_key")).alias("ip"),
        F.when(hit, F.col("_m")).otherwise(F.col("last_failure_at")).alias("last_failure_at"),
        F.col("unblock_at"),
        F.when(~hit, F.col("reset_at"))
        .when(tracked & F.col("blocked"), F.lit(None).cast("timestamp"))
        .otherwise(reset)
        .alias("reset_at"),
        (F.coalesce(F.col("failures"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("failures"),
        F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"),
        F.col("rule_name"),
    )


def allowlisted_at(clients: DataFrame, coverage: DataFrame, at: Column) -> DataFrame:
    """Add ``_allowed``: the client is covered by an entry effective at ``at``.

    ``coverage`` is per normalised address (``ip``, ``always``, ``covered_from``).
    """
    cov = coverage.select(F.col("ip").alias("_key"), "always", "covered_from")
    joined = clients.join(cov, "_key", "left")
    allowed = F.coalesce(F.col("always") | (F.col("covered_from") <= at), F.lit(False))
    return joined.withColumn("_allowed", allowed).drop("always", "covered_from")


def decide_blocks(state: DataFrame, coverage: DataFrame, threshold: Column, at: Column) -> DataFrame:
    """Proposed blocks: unblocked, at or over the threshold, not allowlisted at ``at``.

    Returns the proposals (ip, rule_group, rule_name). A client that already
    has a rule is still proposed.
    """
    keyed = state.withColumn("_key", norm_ip(F.col("ip")))
    flagged = allowlisted_at(keyed, coverage, at)
    due = flagged.filter(~F.col("blocked") & (F.col("failures") >= threshold) & ~F.col("_allowed"))
    return due.select("ip", F.lit(RULE_GROUP).alias("rule_group"), rule_name(F.col("ip")).alias("rule_name"))


def apply_blocks(state: DataFrame, proposals: DataFrame) -> DataFrame:
    """The snapshot with proposed clients blocked and their reset time cleared."""
    hit = proposals.select("ip", F.lit(True).alias("_proposed"))
    joined = state.join(hit, "ip", "left")
    proposed = F.coalesce(F.col("_proposed"), F.lit(False))
    return joined.select(
        "ip", "last_failure_at", "unblock_at",
        F.when(proposed, F.lit(None).cast("timestamp")).otherwise(F.col("reset_at")).alias("reset_at"),
        "failures", (F.col("blocked") | proposed).alias("blocked"), "rule_name",
    )


def release(state: DataFrame, releases: DataFrame) -> DataFrame:
    """Release blocked clients: ``releases`` has ``_key`` and ``_at`` (earliest per key wins).

    A released client gets ``blocked`` false and ``unblock_at`` set to the
    release time; count, rule and reset time stay until the sweep.
    """
    first = releases.groupBy("_key").agg(F.min("_at").alias("_at"))
    keyed = state.withColumn("_key", norm_ip(F.col("ip"))).join(first, "_key", "left")
    freed = F.col("blocked") & F.col("_at").isNotNull()
    return keyed.select(
        "ip", "last_failure_at",
        F.when(freed, F.col("_at")).otherwise(F.col("unblock_at")).alias("unblock_at"),
        "reset_at", "failures",
        F.when(freed, F.lit(False)).otherwise(F.col("blocked")).alias("blocked"),
        "rule_name",
    )


def address_releases(requests: DataFrame, until: Column) -> DataFrame:
    """Release times from requests naming an address."""
    named = requests.filter(F.col("ip").isNotNull() & (F.col("ts") <= until))
    return named.select(norm_ip(F.col("ip")).alias("_key"), F.col("ts").alias("_at"))


def user_releases(requests: DataFrame, failures: DataFrame, since: Column, until: Column) -> DataFrame:
    """Release times from requests naming a user.

    A request releases an address if one of the address's failures after
    ``since`` and at or before the request used that user name (trimmed,
    ignoring case). Failures are first reduced to the earliest time per
    (address, user), for which the first request from then on is sought: within
    the same hour by a running minimum, else it is the first one of a later hour.
    So a user with many requests costs no more per address than one with few.
    """
    user = F.lower(utrim(F.col("user_name"))).alias("_user")
    asked = requests.filter(F.col("user_name").isNotNull() & (F.col("ts") <= until)).select(user, "ts").distinct()
    seen = (
        failures.filter((F.col("ts") > since) & F.col("user_name").isNotNull())
        .groupBy(F.col("ip").alias("_key"), user)
        .agg(F.min("ts").alias("ts"))
        .join(asked.select("_user").distinct(), "_user", "left_semi")
    )
    hour = F.date_trunc("hour", "ts").alias("_hour")
    hours = seen.select("_user", hour, F.lit(None).cast("timestamp").alias("ts")).distinct()
    later = Window.partitionBy("_user").orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    hours = (
        hours.unionByName(asked.select("_user", hour, "ts"))
        .groupBy("_user", "_hour").agg(F.min("ts").alias("_first"))
        .select("_user", "_hour", F.min("_first").over(later).alias("_later"))
    )
    both = seen.select("_key", "_user", hour, "ts", F.lit(None).cast("timestamp").alias("_at")).unionByName(
        asked.select(F.lit(None).cast("string").alias("_key"), "_user", hour, "ts", F.col("ts").alias("_at"))
    )
    from_then = Window.partitionBy("_user", "_hour").orderBy(F.desc("ts"))
    found = both.withColumn("_at", F.min("_at").over(from_then)).filter("_key is not null")
    return found.join(hours, ["_user", "_hour"]).select("_key", F.coalesce("_at", "_later").alias("_at")).filter("_at is not null")


def allowlist_releases(coverage: DataFrame, start: Column, until: Column) -> DataFrame:
    """Release times from allowlist entries effective at or before ``until``.

    Of several entries the earliest time counts. Exact entries, and ranges in effect
    before ``start``, the time of the state, release at ``start``.
    """
    effective = F.when(F.col("always"), start).otherwise(F.greatest(start, F.col("covered_from")))
    cov = coverage.select(F.col("ip").alias("_key"), effective.alias("_at"))
    return cov.filter(F.col("_at") <= until)


def due(state: DataFrame, at: Column) -> Column:
    """Clients to delete at ``at``: a rule and a passed deadline, or a passed reset time."""
    block_over = F.col("rule_name").isNotNull() & F.coalesce(F.col("unblock_at") < at, F.lit(False))
    counter_over = F.coalesce(F.col("reset_at") < at, F.lit(False))
    return block_over | counter_over


def sweep(state: DataFrame, at: Column) -> tuple[DataFrame, DataFrame]:
    """``(remaining, removals)``: the snapshot without due clients, and one audit row per removal."""
    flagged = state.withColumn("_due", due(state, at))
    remaining = flagged.filter(~F.col("_due")).drop("_due")
    gone = flagged.filter(F.col("_due"))
    action = F.when(F.col("rule_name").isNotNull(), F.lit(UNBLOCK)).otherwise(F.lit(RESET_COUNTER))
    text = F.when(
        F.col("rule_name").isNotNull(), F.concat(F.lit("Client "), F.col("ip"), F.lit(" unblocked."))
    ).otherwise(F.concat(F.lit("Failure counter reset for client "), F.col("ip"), F.lit(".")))
    removals = gone.select("ip", action.alias("action"), at.alias("ts"), "rule_name", text.alias("description"))
    return remaining, removals


def anomalies(state: DataFrame, threshold: Column, at: Column) -> DataFrame:
    """State rows that break the state machine's invariants, with the problems found."""
    blocked = F.col("blocked")
    has_rule = F.col("rule_name").isNotNull()
    checks = [
        ("unconfirmed_block", blocked & ~has_rule),
        ("released_pending", ~blocked & has_rule),
        ("overdue_counter", F.col("reset_at") < at),
        ("counter_over_threshold", ~blocked & ~has_rule & (F.col("failures") >= threshold)),
        ("blocked_with_reset", blocked & F.col("reset_at").isNotNull()),
        ("no_last_failure", F.col("last_failure_at").isNull()),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    problems = F.filter(flags, lambda x: x.isNotNull())
    return state.select("ip", problems.alias("problems")).filter(F.size("problems") > 0)
