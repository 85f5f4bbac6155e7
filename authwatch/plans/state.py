"""Periodic state jobs over the carried-over client state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.config import BLOCKED, RULE_GROUP, work_dir
from authwatch.functions.text import norm_ip, utrim
from authwatch.functions.time import lit_ts
from authwatch.operators import allowlist as al
from authwatch.operators import audit as au
from authwatch.operators import state as st
from authwatch.operators.policy import effective_policy, with_unblock_time
from authwatch.plans import sql_parts as _q
from authwatch.plans.common import DEFAULT_AS_OF, DEFAULT_STATE_AT, accepted_failures, policy_of, tables, written


def _client_coverage(t) -> DataFrame:
    clients = t["client_status"].select(norm_ip(F.col("ip")).alias("ip"))
    return al.coverage(clients, t["allowlist"], t["cidr_requests"])


def blocked_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.blocked_clients(tables(spark, tables_dir)["client_status"])


def count_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carried-over state with every accepted failure merged in."""
    t = tables(spark, tables_dir)
    policy = policy_of(t)
    return st.count_failures(t["client_status"], accepted_failures(t), F.lit(policy.reset_minutes))


def _proposals(t, at: str) -> DataFrame:
    policy = policy_of(t)
    return st.decide_blocks(t["client_status"], _client_coverage(t), F.lit(policy.threshold), lit_ts(at))


def decide_blocks(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_STATE_AT, out_dir: str | None = None
) -> DataFrame:
    """Proposed blocks for unblocked clients at or over the threshold, not allowlisted.

    Writes ``proposals`` and ``client_state``, in which the proposed clients are
    blocked and have no reset time, to ``out_dir`` (by default a new folder).
    """
    t = tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "decide-blocks")
    proposals = written(_proposals(t, at), f"{out}/proposals")
    written(st.apply_blocks(t["client_status"], proposals), f"{out}/client_state")
    return proposals


def confirm_blocks(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_STATE_AT, out_dir: str | None = None
) -> DataFrame:
    """Confirm pending blocks once: store the rule name and the unblock time.

    Pending blocks are the new proposals plus blocked clients without a
    rule. A client that already has a rule keeps it and is not confirmed
    again, so running the step twice changes nothing.

    Writes the ``confirmations`` and a 'Blocked' row for each client confirmed
    now, ``audit_rows``, to ``out_dir`` (by default a new folder).
    """
    t = tables(spark, tables_dir)
    state = t["client_status"]
    proposed = _proposals(t, at).select("ip")
    unconfirmed = state.filter(F.col("blocked") & F.col("rule_name").isNull()).select("ip")
    pending = proposed.unionByName(unconfirmed).distinct().join(state, "ip")
    timed = with_unblock_time(pending.select("ip", "last_failure_at"), t["audit_history"], t["login_policy"], at)
    joined = pending.join(timed.select("ip", F.col("unblock_at").alias("_new_unblock")), "ip")
    confirm = F.col("rule_name").isNull()
    confirmations = joined.select(
        "ip",
        F.when(confirm, st.rule_name(F.col("ip"))).otherwise(F.col("rule_name")).alias("rule_name"),
        F.when(confirm, F.col("_new_unblock")).otherwise(F.col("unblock_at")).alias("unblock_at"),
        confirm.alias("confirmed"),
    )
    out = out_dir or work_dir(spark, "confirm-blocks")
    confirmations = written(confirmations, f"{out}/confirmations")
    text = F.concat(F.lit("Client "), "ip", F.lit(" blocked."))
    logged = confirmations.where("confirmed").select("ip", lit_ts(at).alias("ts"), F.lit(BLOCKED).alias("action"), text.alias("description"))
    written(logged, f"{out}/audit_rows")
    return confirmations


def with_unblock_time_report(spark: SparkSession, tables_dir: str, at: str = DEFAULT_STATE_AT) -> DataFrame:
    """Unblock time with the repeat-offender penalty for each blocked client."""
    t = tables(spark, tables_dir)
    blocked = t["client_status"].filter(F.col("blocked")).select("ip", "last_failure_at")
    return with_unblock_time(blocked, t["audit_history"], t["login_policy"], at).select("ip", "prior_blocks", "unblock_at")


def unblock_by_address(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, tables_dir)
    return st.release(t["client_status"], st.address_releases(t["unblock_requests"], lit_ts(as_of)))


def unblock_by_user(
    spark: SparkSession, tables_dir: str, since: str = DEFAULT_STATE_AT, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    t = tables(spark, tables_dir)
    releases = st.user_releases(t["unblock_requests"], accepted_failures(t), lit_ts(since), lit_ts(as_of))
    return st.release(t["client_status"], releases)


def release_allowlisted(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_STATE_AT, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    t = tables(spark, tables_dir)
    releases = st.allowlist_releases(_client_coverage(t), lit_ts(start), lit_ts(as_of))
    return st.release(t["client_status"], releases)


def sweep_expired(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """One audit row per client whose block or counter deadline has passed.

    Writes these ``removals`` and the ``client_state`` without such clients to
    ``out_dir`` (by default a new folder).
    """
    remaining, removals = st.sweep(tables(spark, tables_dir)["client_status"], lit_ts(as_of))
    out = out_dir or work_dir(spark, "sweep")
    written(remaining, f"{out}/client_state")
    return written(removals, f"{out}/removals")


def expiry_sweep(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_STATE_AT, as_of: str = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """The client state after releases (allowlist, address, user; earliest wins) and the sweep at ``as_of``.

    Writes to ``out_dir`` (by default a new folder): ``removals``, the audit rows of removed
    clients; ``rule_removals`` for those with a rule; ``failure_details`` of the others;
    ``audit_log``, the retained history by day; and ``client_state``, last.
    """
    t = tables(spark, tables_dir)
    out, until = out_dir or work_dir(spark, "expiry-sweep"), lit_ts(as_of)
    failures = accepted_failures(t).select("ip", "seq", "ts", "user_name", "message")
    failures = written(failures, work_dir(spark, "failures"))
    releases = (
        st.allowlist_releases(_client_coverage(t), lit_ts(start), until)
        .unionByName(st.address_releases(t["unblock_requests"], until))
        .unionByName(st.user_releases(t["unblock_requests"], failures, lit_ts(start), until))
    )
    released = written(st.release(t["client_status"], releases), work_dir(spark, "released"))
    remaining, removals = st.sweep(released, until)
    removals = written(removals, f"{out}/removals")
    rules = removals.filter(F.col("rule_name").isNotNull()).select(
        "ts", F.lit("remove").alias("op"), "ip", F.lit(RULE_GROUP).alias("rule_group"), "rule_name"
    )
    written(rules, f"{out}/rule_removals")
    tracked = remaining.select(norm_ip(F.col("ip")).alias("ip")).distinct()
    written(failures.join(tracked, "ip", "left_semi"), f"{out}/failure_details")
    kept = au.apply_retention(t["audit_history"], effective_policy(t["login_policy"]), until)
    written(au.with_log_date(kept), f"{out}/audit_log", by="log_date")
    return written(remaining, f"{out}/client_state")


def prune_details(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Accepted failures of clients still in the state after the sweep at ``as_of``."""
    t = tables(spark, tables_dir)
    remaining, _ = st.sweep(t["client_status"], lit_ts(as_of))
    keys = remaining.select(norm_ip(F.col("ip")).alias("ip")).distinct()
    return accepted_failures(t).join(keys, "ip", "left_semi").select("ip", "seq", "ts", "user_name", "message")


def client_status_anomalies(spark: SparkSession, tables_dir: str, at: str = DEFAULT_STATE_AT) -> DataFrame:
    t = tables(spark, tables_dir)
    return st.anomalies(t["client_status"], F.lit(policy_of(t).threshold), lit_ts(at))


def _blank(c):
    return c.isNull() | (utrim(c) == "")


def invalid_unblock_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unblock requests that cannot be applied as stated, with the first problem."""
    requests = tables(spark, tables_dir)["unblock_requests"]
    copy = F.row_number().over(Window.partitionBy("seq").orderBy("ts", "ip", "user_name"))
    problem = (
        F.when(F.col("ip").isNotNull() & F.col("user_name").isNotNull(), "both")
        .when(_blank(F.col("ip")) & _blank(F.col("user_name")), "neither")
        .when(F.col("ip") != utrim(F.col("ip")), "padded")
        .when(F.col("_copy") > 1, "redelivered")
    )
    flagged = requests.withColumn("_copy", copy).withColumn("problem", problem)
    return flagged.filter(F.col("problem").isNotNull()).select("seq", "ts", "ip", "user_name", "problem")


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
BLOCKED_CLIENTS_SQL = """
SELECT ip, last_failure_at, unblock_at, reset_at, failures, rule_name FROM client_status WHERE blocked"""

SWEEP_EXPIRED_SQL = """
SELECT ip, CASE WHEN rule_name IS NOT NULL THEN 'Unblock' ELSE 'Reset Counter' END AS action,
       TIMESTAMPTZ '2026-03-30 12:00:00+00' AS ts, rule_name,
       CASE WHEN rule_name IS NOT NULL THEN 'Client ' || ip || ' unblocked.'
            ELSE 'Failure counter reset for client ' || ip || '.' END AS description
FROM client_status
WHERE (rule_name IS NOT NULL AND unblock_at < TIMESTAMPTZ '2026-03-30 12:00:00+00')
   OR reset_at < TIMESTAMPTZ '2026-03-30 12:00:00+00'"""

UNBLOCK_BY_ADDRESS_SQL = f"""
WITH req AS (
  SELECT lower({_q.utrim("ip")}) AS k, min(ts) AS at FROM unblock_requests
  WHERE ip IS NOT NULL AND ts <= TIMESTAMPTZ '2026-03-30 12:00:00+00' GROUP BY 1
)
SELECT c.ip, c.last_failure_at,
       CASE WHEN c.blocked AND r.at IS NOT NULL THEN r.at ELSE c.unblock_at END AS unblock_at,
       c.reset_at, c.failures,
       CASE WHEN c.blocked AND r.at IS NOT NULL THEN FALSE ELSE c.blocked END AS blocked,
       c.rule_name
FROM client_status c LEFT JOIN req r ON r.k = lower({_q.utrim("c.ip")})"""

CLIENT_STATUS_ANOMALIES_SQL = """
WITH s AS (SELECT max(value) FILTER (WHERE setting_id = 2) AS threshold FROM login_policy),
f AS (
  SELECT c.ip, list_filter([
      CASE WHEN c.blocked AND c.rule_name IS NULL THEN 'unconfirmed_block' END,
      CASE WHEN NOT c.blocked AND c.rule_name IS NOT NULL THEN 'released_pending' END,
      CASE WHEN c.reset_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'overdue_counter' END,
      CASE WHEN NOT c.blocked AND c.rule_name IS NULL AND c.failures >= s.threshold THEN 'counter_over_threshold' END,
      CASE WHEN c.blocked AND c.reset_at IS NOT NULL THEN 'blocked_with_reset' END,
      CASE WHEN c.last_failure_at IS NULL THEN 'no_last_failure' END], lambda x: x IS NOT NULL) AS problems
  FROM client_status c, s
)
SELECT ip, problems FROM f WHERE len(problems) > 0"""

INVALID_UNBLOCK_REQUESTS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY ts, ip, user_name) AS copy FROM unblock_requests),
p AS (
  SELECT seq, ts, ip, user_name,
    CASE WHEN ip IS NOT NULL AND user_name IS NOT NULL THEN 'both'
         WHEN (ip IS NULL OR {_q.utrim("ip")} = '') AND (user_name IS NULL OR {_q.utrim("user_name")} = '') THEN 'neither'
         WHEN ip <> {_q.utrim("ip")} THEN 'padded'
         WHEN copy > 1 THEN 'redelivered' END AS problem
  FROM r
)
SELECT * FROM p WHERE problem IS NOT NULL"""

_STATE_AT = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
_AS_OF = "TIMESTAMPTZ '2026-03-30 12:00:00+00'"

COUNT_FAILURES_SQL = f"""{_q.ACCEPTED},
{_q.POLICY.strip()},
b AS (SELECT ip AS k, count(*) AS n, max(ts) AS m FROM accepted GROUP BY ip),
c AS (SELECT *, lower({_q.utrim("ip")}) AS k FROM client_status)
SELECT coalesce(c.ip, b.k) AS ip,
       CASE WHEN b.n IS NOT NULL THEN b.m ELSE c.last_failure_at END AS last_failure_at,
       c.unblock_at,
       CASE WHEN b.n IS NULL THEN c.reset_at WHEN c.ip IS NOT NULL AND c.blocked THEN NULL
            ELSE b.m + to_minutes(s.reset_minutes) END AS reset_at,
       CAST(coalesce(c.failures, 0) + coalesce(b.n, 0) AS BIGINT) AS failures,
       coalesce(c.blocked, FALSE) AS blocked, c.rule_name
FROM c FULL OUTER JOIN b ON c.k = b.k CROSS JOIN settings s"""

DECIDE_BLOCKS_SQL = f"""WITH {_q.POLICY.strip()},
{_q.RANGES.strip()},
ck AS (SELECT DISTINCT lower({_q.utrim("ip")}) AS ip FROM client_status),
{_q.coverage("ck").strip()}
SELECT c.ip, 'failed-login block' AS rule_group, 'failed-login block - ' || c.ip AS rule_name
FROM client_status c CROSS JOIN settings s LEFT JOIN coverage v ON v.ip = lower({_q.utrim("c.ip")})
WHERE NOT c.blocked AND c.failures >= s.threshold
  AND NOT coalesce(v.always OR v.covered_from <= {_STATE_AT}, FALSE)"""

PRUNE_DETAILS_SQL = f"""{_q.ACCEPTED},
remaining AS (
  SELECT lower({_q.utrim("ip")}) AS k FROM client_status
  WHERE NOT (coalesce(rule_name IS NOT NULL AND unblock_at < {_AS_OF}, FALSE) OR coalesce(reset_at < {_AS_OF}, FALSE))
)
SELECT ip, seq, ts, user_name, message FROM accepted WHERE ip IN (SELECT k FROM remaining)"""

WITH_UNBLOCK_TIME_REPORT_SQL = f"""WITH {_q.POLICY.strip()},
pb AS (
  SELECT a.ip, count(*) AS n FROM audit_history a, settings s
  WHERE a.action = 'Blocked'
    AND (a.ts IS NULL OR s.retention_days IS NULL OR a.ts >= {_STATE_AT} - to_days(s.retention_days))
  GROUP BY a.ip
)
SELECT c.ip, CAST(coalesce(pb.n, 0) AS BIGINT) AS prior_blocks,
       CASE WHEN s.block_hours IS NULL OR c.last_failure_at IS NULL THEN NULL
            ELSE c.last_failure_at + to_hours(CAST(s.block_hours + coalesce(pb.n, 0) * s.penalty_hours AS BIGINT)) END AS unblock_at
FROM client_status c CROSS JOIN settings s LEFT JOIN pb ON pb.ip = c.ip
WHERE c.blocked"""
