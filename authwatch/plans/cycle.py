"""The periodic block cycle: carry on from the stored client state, and leave the next one.

A store is a folder with one part per run, named by the run's as-of time:

* ``audit_log``: the run's new audit rows;
* ``failure_details``: failures of the current episode of each tracked client;
* ``rule_changes``: firewall rules to add and to remove;
* ``client_state``: the state at the as-of time, written last.

The next run carries on from the newest state. A run that is repeated, also after it
broke off, replaces and repeats nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import BLOCKED, work_dir
from authwatch.functions.text import norm_ip
from authwatch.functions.time import lit_ts, micros_of
from authwatch.operators import allowlist as al
from authwatch.operators import audit as au
from authwatch.operators.policy import effective_policy
from authwatch.operators.replay import Replay, carried_inputs
from authwatch.plans.common import DEFAULT_AS_OF, DEFAULT_STATE_AT, accepted_failures, policy_of, tables, written
from authwatch.sources.tables import Tables
from authwatch.streaming.jobs import finished, latest_snapshot, read_batches, write_batch


def whole_log(t: Tables, store: str, before: int | None = None) -> DataFrame:
    """The stored history and the rows of all runs, or of those ``before`` a time."""
    history = t["audit_history"].select("ip", "log_seq", "ts", "action", "description")
    runs = [n for n in finished(t.spark, f"{store}/audit_log") if before is None or n < before]
    return history.unionByName(read_batches(t.spark, f"{store}/audit_log", max(runs))) if runs else history


def retained_log(spark: SparkSession, tables_dir: str, store: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The audit log without the rows that are older than the retention at ``as_of``."""
    t = tables(spark, tables_dir)
    return au.apply_retention(whole_log(t, store), effective_policy(t["login_policy"]), lit_ts(as_of))


def block_decisions_from_state(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, store: str | None = None
) -> DataFrame:
    """Audit rows of the time since the last run, or since the client status table if there was none.

    ``store`` is by default a new folder. Each address's rows are numbered from 1.
    Run in parts, the job logs the same actions at the same times as in one run.
    """
    t = tables(spark, tables_dir)
    store = (store or work_dir(spark, "block-cycle")).rstrip("/")
    run = micros_of(as_of)
    earlier = [n for n in finished(spark, f"{store}/client_state") if n < run]
    start = datetime.fromtimestamp(max(earlier) / 1e6, timezone.utc).isoformat() if earlier else DEFAULT_STATE_AT
    state = latest_snapshot(spark, f"{store}/client_state", run) if earlier else t["client_status"]

    since = F.col("ts") > lit_ts(start)
    failures = written(accepted_failures(t).filter(since), work_dir(spark, "failures"))
    known = state.groupBy(norm_ip(F.col("ip")).alias("key")).agg(F.min_by("last_failure_at", "ip").alias("seen"))
    known = known.withColumnRenamed("key", "ip")
    coverage = al.coverage(failures.select("ip").union(known.select("ip")), t["allowlist"], t["cidr_requests"])
    blocks = whole_log(t, store, run).filter(F.col("action") == BLOCKED)
    replay = Replay(
        failures, t["unblock_requests"].filter(since), coverage, policy_of(t), as_of,
        start=start, more=carried_inputs(state, blocks, start),
    )
    replay.folded = written(replay.folded, work_dir(spark, "decisions"))

    write_batch(replay.audit_log(), f"{store}/audit_log", run)
    write_batch(_details(replay, latest_snapshot(spark, f"{store}/failure_details", run), start), f"{store}/failure_details", run)
    write_batch(replay.rule_feed, f"{store}/rule_changes", run)
    clients = replay.client_state.join(known, "ip", "left").withColumn("last_failure_at", F.coalesce("last_failure_at", "seen"))
    write_batch(clients.drop("seen"), f"{store}/client_state", run)
    return spark.read.parquet(finished(spark, f"{store}/audit_log")[run])


def _details(replay: Replay, before: DataFrame | None, start: str) -> DataFrame:
    """Failures of the current episodes; those of earlier runs stay if the episode goes on."""
    if before is None:
        return replay.failure_details
    going_on = replay.episode_starts.filter(F.col("_ep_ts") == lit_ts(start)).select("ip")
    return replay.failure_details.unionByName(before.join(going_on, "ip", "left_semi"))
