"""Jobs built on the replay of the whole failure history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import BLOCKED, IGNORED, RESET_COUNTER, UNBLOCK, work_dir
from authwatch.functions.ip import ipv4_number, ipv4_text
from authwatch.functions.time import lit_ts
from authwatch.operators.audit import with_log_date
from authwatch.operators.policy import Policy, with_risk
from authwatch.operators.replay import Replay, decision_rows, replay_scenarios, user_release_inputs
from authwatch.plans.common import DEFAULT_AS_OF, accepted_failures, failure_coverage, policy_of, tables, written


def replay_of(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, accounts: bool = False, users: bool = False,
    keep: tuple[str, ...] = ("user_name", "message"),
) -> Replay:
    """Replay accepted failures and address unblock requests up to ``as_of``.

    The failures and the decisions are written to the checkpoint folder once, so
    that no result parses the feed or runs the state machine again. Of the failures,
    only address, time, ``seq`` and the columns in ``keep`` are written. ``accounts``
    lets risky accounts block at once, ``users`` applies requests by user name too.
    """
    t = tables(spark, tables_dir)
    columns = {"ip", "ts", "seq", *keep} | ({"event_code", "user_name"} if accounts else {"user_name"} if users else set())
    failures = accepted_failures(t)
    failures = written(failures.select([c for c in failures.columns if c in columns]), work_dir(spark, "failures"))
    risky = None
    if accounts:
        failures = with_risk(failures, t["accounts"])
        risky = F.col("risky")
    replay = Replay(
        failures,
        t["unblock_requests"],
        failure_coverage(t, failures),
        policy_of(t),
        as_of,
        risky=risky,
        more=user_release_inputs(failures, t["unblock_requests"], as_of) if users else None,
    )
    replay.folded = written(replay.folded, work_dir(spark, "decisions"))
    return replay


def block_decision_replay(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The full audit log of the replay: ip, log_seq, ts, action, description.

    Writes ``audit_log`` by date, ``client_state``, ``failure_details`` and
    ``rule_changes`` to ``out_dir`` (by default a new folder).
    """
    replay = replay_of(spark, tables_dir, as_of)
    out = out_dir or work_dir(spark, "replay")
    log = written(with_log_date(replay.audit_log()), f"{out}/audit_log", by="log_date")
    written(replay.client_state, f"{out}/client_state")
    written(replay.failure_details, f"{out}/failure_details")
    written(replay.rule_feed, f"{out}/rule_changes")
    return log.drop("log_date")


def account_threshold_replay(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replay where packet errors and risky accounts block after one failure."""
    return replay_of(spark, tables_dir, as_of, accounts=True, keep=("message",)).audit_log()


def blocked_user_release_replay(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replay where a request by user name releases the addresses whose current episode used the name."""
    return replay_of(spark, tables_dir, as_of, users=True, keep=("message",)).audit_log()


def replay_client_state(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Client state (counting or blocked) at ``as_of`` after the replay."""
    return replay_of(spark, tables_dir, as_of, keep=()).client_state


def replay_failure_details(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failures of the current episode of each client tracked at ``as_of``."""
    return replay_of(spark, tables_dir, as_of).failure_details


def firewall_rule_feed(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rules to add for each replayed block and to remove for each unblock."""
    return replay_of(spark, tables_dir, as_of, keep=()).rule_feed


def block_durations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every replayed block with its release time and length in hours.

    Blocks and unblocks of an address alternate, so the n-th 'Blocked' row
    pairs with the n-th 'Unblock' row: both are numbered per address and
    equi-joined, which avoids a per-address window over the whole log.
    """
    decisions = replay_of(spark, tables_dir, as_of, keep=()).decisions.filter(F.col("action").isin(BLOCKED, UNBLOCK))
    from pyspark.sql import Window

    numbered = decisions.withColumn(
        "block_number", F.row_number().over(Window.partitionBy("ip", "action").orderBy("k_t", "k_c", "k_s", "k_d"))
    )
    blocks = numbered.filter(F.col("action") == BLOCKED).select("ip", "block_number", F.col("ts").alias("blocked_at"))
    ends = numbered.filter(F.col("action") == UNBLOCK).select("ip", "block_number", F.col("ts").alias("released_at"))
    paired = blocks.join(ends, ["ip", "block_number"], "left")
    end = F.coalesce(F.col("released_at"), lit_ts(as_of))
    hours = (F.unix_micros(end) - F.unix_micros(F.col("blocked_at"))) / F.lit(3_600_000_000.0)
    return paired.select(
        "ip",
        F.col("block_number").cast("long").alias("block_number"),
        "blocked_at",
        "released_at",
        hours.alias("hours"),
        F.col("released_at").isNull().alias("ongoing"),
    )


def subnet_block_rollup(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replayed blocks of IPv4 clients grouped by /24 network."""
    blocks = replay_of(spark, tables_dir, as_of, keep=()).decisions.filter(F.col("action") == BLOCKED)
    keyed = blocks.withColumn("_num", ipv4_number(F.col("ip"))).filter(F.col("_num").isNotNull())
    network = F.concat(ipv4_text(F.shiftright(F.col("_num"), 8) * 256), F.lit("/24"))
    return keyed.groupBy(network.alias("network")).agg(
        F.countDistinct("ip").alias("blocked_ips"), F.count(F.lit(1)).alias("blocks")
    )


def _scenarios(base: Policy) -> list[tuple[int, int, int, Policy]]:
    out = []
    for threshold in (3, 5, 10):
        for block_hours in (24, 0):
            for retention_days in (90, 7):
                p = base.with_raw(threshold=threshold, block_hours=block_hours, retention_days=retention_days)
                out.append((threshold, block_hours, retention_days, p))
    return out


def policy_what_if(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Decision totals for alternative thresholds, block lengths and retentions.

    All scenarios run in one pass: the failure history is shuffled and sorted
    once and the fold carries one state per scenario.
    """
    t = tables(spark, tables_dir)
    failures = written(accepted_failures(t).select("ip", "ts", "seq"), work_dir(spark, "failures"))
    scenarios = _scenarios(policy_of(t))
    folded = replay_scenarios(
        failures, t["unblock_requests"], failure_coverage(t, failures), [s[3] for s in scenarios], as_of
    )
    folded = written(folded, work_dir(spark, "decisions"))
    decisions = decision_rows(folded)
    counts = decisions.groupBy("scenario").agg(
        *[
            F.count(F.when(F.col("action") == a, 1)).alias(name)
            for a, name in ((BLOCKED, "blocks"), (UNBLOCK, "unblocks"), (IGNORED, "ignores"), (RESET_COUNTER, "counter_resets"))
        ]
    )
    blocked = (
        folded.filter((F.col("rec") == "S") & F.col("blocked"))
        .groupBy("scenario")
        .agg(F.count(F.lit(1)).alias("blocked_at_as_of"))
    )
    grid = spark.createDataFrame(
        [(i, s[0], s[1], s[2]) for i, s in enumerate(scenarios)],
        "scenario int, threshold int, block_hours int, retention_days int",
    )
    out = grid.join(counts, "scenario", "left").join(blocked, "scenario", "left")
    return out.select(
        "threshold",
        "block_hours",
        "retention_days",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("blocks", "unblocks", "ignores", "counter_resets", "blocked_at_as_of")
        ],
    )


def country_block_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which countries produce the most blocks: replay, count per client, sum per country."""
    from authwatch.operators import audit as au
    from authwatch.operators import geo
    from authwatch.plans.geo import country_totals

    t = tables(spark, tables_dir)
    replay = replay_of(spark, tables_dir, as_of, keep=())
    per_client = au.stat_counts(replay.decisions.unionByName(_failure_actions(replay), allowMissingColumns=True))
    return country_totals(per_client, geo.dimension(t["geo_responses"]))


def _failure_actions(replay: Replay) -> DataFrame:
    """One 'Login Failure' row per replayed failure (for counting only)."""
    from authwatch.functions.time import lit_ts as _lit

    kept = replay.failures.filter(F.col("ts") <= _lit(replay.as_of))
    return kept.select("ip", "ts", F.lit("Login Failure").alias("action"))


def blocked_locations_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Locations of every client tracked at ``as_of`` after the replay, newest failure first."""
    from authwatch.operators import geo
    from authwatch.plans.geo import locations

    t = tables(spark, tables_dir)
    state = replay_of(spark, tables_dir, as_of, keep=()).client_state
    return locations(state, geo.dimension(t["geo_responses"]))


def current_blocks_by_country(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clients blocked (and permanently blocked) or counting at ``as_of``, per country."""
    from authwatch.operators import geo

    t = tables(spark, tables_dir)
    state = replay_of(spark, tables_dir, as_of, keep=()).client_state
    joined = state.join(geo.dimension(t["geo_responses"]).select("ip", "country_name"), "ip", "left")
    out = joined.groupBy("country_name").agg(
        F.count(F.when(F.col("blocked"), 1)).alias("blocked"),
        F.count(F.when(F.col("blocked") & F.col("unblock_at").isNull(), 1)).alias("permanent"),
        F.count(F.when(~F.col("blocked"), 1)).alias("counting"),
    )
    return out.orderBy(F.col("blocked").desc(), F.col("country_name").asc_nulls_last())


def repeat_offenders(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clients blocked at least twice in the retained history plus the replayed period."""
    t = tables(spark, tables_dir)
    policy = policy_of(t)
    replayed = replay_of(spark, tables_dir, as_of, keep=()).decisions.filter(F.col("action") == BLOCKED).select("ip", "ts")
    stored = t["audit_history"].filter(F.col("action") == BLOCKED).select("ip", "ts")
    blocks = stored.unionByName(replayed)
    if policy.retention_days is not None:
        cutoff = F.timestamp_add("DAY", F.lit(-policy.retention_days), lit_ts(as_of))
        blocks = blocks.filter(F.col("ts").isNull() | (F.col("ts") >= cutoff))
    per_ip = blocks.groupBy("ip").agg(
        F.count(F.lit(1)).alias("blocks"), F.min("ts").alias("first_blocked_at"), F.max("ts").alias("last_blocked_at")
    )
    if policy.block_hours is None:
        next_hours = F.lit(None).cast("long")
    else:
        next_hours = (F.lit(policy.block_hours) + F.col("blocks") * F.lit(policy.penalty_hours)).cast("long")
    return per_ip.filter(F.col("blocks") >= 2).select(
        "ip", "blocks", "first_blocked_at", "last_blocked_at", next_hours.alias("next_block_hours")
    )


def refresh_client_stats(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Statistics of the stored history updated with the replayed rows and purged rows.

    The stored statistics are computed once from the history; the replayed
    rows are added and the rows that retention purges at ``as_of`` are
    subtracted, as signed per-address deltas. Writes ``client_stats`` to
    ``out_dir`` (by default a new folder).
    """
    from authwatch.operators import audit as au

    out = out_dir or work_dir(spark, "refresh-stats")
    t = tables(spark, tables_dir)
    policy = policy_of(t)
    history = t["audit_history"]
    replay = replay_of(spark, tables_dir, as_of, keep=())
    added = replay.decisions.select("ip", "ts", "action").unionByName(_failure_actions(replay))
    if policy.retention_days is None:
        purged = history.limit(0)
        purged_added = added.limit(0)
    else:
        cutoff = F.timestamp_add("DAY", F.lit(-policy.retention_days), lit_ts(as_of))
        purged = history.filter(F.col("ts") < cutoff)
        purged_added = added.filter(F.col("ts") < cutoff)
    stored = written(au.client_stats(history), f"{out}/before")
    refreshed = au.refresh_stats(stored, added, purged.select("ip", "ts", "action").unionByName(purged_added))
    return written(refreshed, f"{out}/client_stats")
