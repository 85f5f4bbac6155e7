"""Findings for operators: attacks that blocks miss, rules out of step, users locked out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.config import BLOCKED, UNBLOCK
from authwatch.functions.time import lit_ts
from authwatch.operators.episodes import failure_episodes
from authwatch.operators.policy import Policy
from authwatch.operators.state import rule_name
from authwatch.plans.common import DEFAULT_AS_OF, failure_coverage, policy_of, tables
from authwatch.plans.replay import block_decision_replay, replay_of


def failures_while_blocked(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Blocks during which the address still reached the server.

    While an address is blocked its log holds failures only, so their number and
    ends follow from the log numbers around the block; no failures are gathered.
    """
    log = block_decision_replay(spark, tables_dir, as_of)
    order = Window.partitionBy("ip").orderBy("log_seq")
    acts = log.filter(F.col("action").isin(BLOCKED, UNBLOCK)).withColumn("_end", F.lead("log_seq").over(order))
    blocks = acts.filter(F.col("action") == BLOCKED).withColumn("block_number", F.row_number().over(order).cast("long"))
    blocks = blocks.join(log.groupBy("ip").agg((F.max("log_seq") + 1).alias("_after")), "ip")
    blocks = blocks.select(
        "ip", "block_number", F.col("ts").alias("blocked_at"), (F.col("log_seq") + 1).alias("_first"),
        (F.coalesce("_end", "_after") - 1).alias("_last"),
    ).filter("_last >= _first")
    first = log.select("ip", F.col("log_seq").alias("_first"), F.col("ts").alias("first_failure_at"))
    last = log.select("ip", F.col("log_seq").alias("_last"), F.col("ts").alias("last_failure_at"))
    return blocks.join(first, ["ip", "_first"]).join(last, ["ip", "_last"]).select(
        "ip", "block_number", "blocked_at", (F.col("_last") - F.col("_first") + 1).alias("failures"),
        "first_failure_at", "last_failure_at",
    )


def _unblocked_failures(spark: SparkSession, tables_dir: str, as_of: str) -> tuple[DataFrame, Policy]:
    """Failures of addresses that were never blocked and are not allowlisted at ``as_of``."""
    t = tables(spark, tables_dir)
    replay = replay_of(spark, tables_dir, as_of)
    failures = replay.failures.filter(F.col("ts") <= lit_ts(as_of))
    blocked = replay.decisions.filter(F.col("action") == BLOCKED).select("ip")
    allowed = failure_coverage(t, failures).filter(F.col("always") | (F.col("covered_from") <= lit_ts(as_of))).select("ip")
    return failures.join(blocked.union(allowed).distinct(), "ip", "left_anti"), policy_of(t)


def slow_attackers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Addresses that fail often enough to be blocked, but so slowly that their counter resets first."""
    failures, policy = _unblocked_failures(spark, tables_dir, as_of)
    found = failure_episodes(failures, F.lit(policy.reset_minutes)).groupBy("ip").agg(
        F.count("*").alias("failures"), F.max("episode").alias("episodes"),
        F.countDistinct(F.lower("user_name")).alias("distinct_users"),
        F.min("ts").alias("first_failure_at"), F.max("ts").alias("last_failure_at"),
    )
    return found.filter(F.col("failures") >= policy.threshold)


def distributed_account_attacks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs of failures against one account from many addresses, none of which was blocked."""
    failures, policy = _unblocked_failures(spark, tables_dir, as_of)
    # Episodes are numbered per account here, which takes the address's place.
    by_user = failures.filter("user_name is not null").select(
        F.lower("user_name").alias("ip"), F.col("ip").alias("address"), "ts", "seq"
    )
    runs = failure_episodes(by_user, F.lit(policy.reset_minutes)).groupBy(F.col("ip").alias("user_key"), "episode").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("failures"),
        F.countDistinct("address").alias("ips"),
    )
    return runs.filter(F.col("failures") >= policy.threshold).drop("episode")


def firewall_rule_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that bring the installed rules, as logged, in step with the client state."""
    t = tables(spark, tables_dir)
    acts = t["audit_history"].filter(F.col("action").isin(BLOCKED, UNBLOCK) & F.col("ts").isNotNull())
    logged = acts.groupBy("ip").agg(F.max(F.struct("ts", "log_seq", "action")).alias("last"))
    held = t["client_status"].filter("rule_name is not null").select("ip", F.lit(True).alias("_held"))
    op = F.when(F.col("_held") & (F.col("last.action") == UNBLOCK), "add").when(
        F.col("_held").isNull() & (F.col("last.action") == BLOCKED), "remove"
    )
    found = logged.join(held, "ip", "left").withColumn("op", op).filter("op is not null")
    return found.select("ip", "op", rule_name(F.col("ip")).alias("rule_name"), F.col("last.ts").alias("logged_at"))


def locked_out_accounts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Enabled accounts whose failures sit behind a block still in force, per address."""
    replay = replay_of(spark, tables_dir, as_of)
    blocked = replay.client_state.filter("blocked").select("ip", "unblock_at")
    users = replay.failure_details.filter("user_name is not null").groupBy(F.lower("user_name").alias("user_key"), "ip").agg(
        F.count("*").alias("failures"), F.max("ts").alias("last_failure_at")
    )
    others = users.groupBy("ip").agg((F.count("*") - 1).alias("other_users"))
    accounts = tables(spark, tables_dir)["accounts"].filter("not coalesce(disabled, false)")
    enabled = accounts.select(F.lower("user_name").alias("user_key")).distinct()
    found = users.join(blocked, "ip").join(others, "ip").join(enabled, "user_key", "left_semi")
    return found.select("user_key", "ip", "failures", "last_failure_at", "other_users", "unblock_at")
