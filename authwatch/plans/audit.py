"""Jobs over the stored audit history: statistics, retention, archive, rule changes."""

from __future__ import annotations

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import RULE_GROUP, work_dir
from authwatch.functions.time import instant, lit_ts, utc_date
from authwatch.operators import audit as au
from authwatch.operators.policy import effective_policy
from authwatch.plans.common import DEFAULT_AS_OF, DEFAULT_STATE_AT, appended, tables
from authwatch.sources.day_log import by_day_and_address, purge


def client_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client action counts over the stored audit history (all rows)."""
    return au.client_stats(tables(spark, tables_dir)["audit_history"])


def apply_retention(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_AS_OF, table: str | None = None
) -> DataFrame:
    """Audit history rows retained at ``at``.

    Purges the log stored as ``table``: expired days are dropped and the boundary day
    is rewritten; other days stay as they are. A table that doesn't exist (by default
    one with a new name) is first made from the audit history.
    """
    t = tables(spark, tables_dir)
    folder = work_dir(spark, "audit-log")
    table = table or f"audit_log_{uuid4().hex}"
    if not spark.catalog.tableExists(table):
        by_day_and_address(au.with_log_date(t["audit_history"])).option("path", f"{folder}/days").saveAsTable(table)
    days = effective_policy(t["login_policy"]).first()["retention_days"]
    if days is not None:
        purge(spark, table, instant(at) - timedelta(days=days), f"{folder}/boundary")
    return spark.table(table).select(t["audit_history"].columns)


def audit_log_archive(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_STATE_AT, out_dir: str | None = None
) -> DataFrame:
    """Retained audit history at ``at`` with its UTC ``log_date``.

    Added to the archive in ``out_dir`` (by default a new folder), which has one
    partition per day, sorted by address; running it again adds only rows that the archive lacks.
    """
    t = tables(spark, tables_dir)
    kept = au.apply_retention(t["audit_history"], effective_policy(t["login_policy"]), lit_ts(at))
    return appended(au.with_log_date(kept), out_dir or work_dir(spark, "audit-archive"), "log_seq")


def rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firewall rule additions ('Blocked') and removals ('Unblock') of the stored history."""
    audit = tables(spark, tables_dir)["audit_history"]
    acted = audit.filter(F.col("action").isin("Blocked", "Unblock"))
    return acted.select(
        "log_seq",
        "ts",
        F.when(F.col("action") == "Blocked", "add").otherwise("remove").alias("op"),
        "ip",
        F.lit(RULE_GROUP).alias("rule_group"),
        F.concat(F.lit(RULE_GROUP + " - "), F.col("ip")).alias("rule_name"),
    )


def daily_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct clients per UTC day and action."""
    audit = tables(spark, tables_dir)["audit_history"]
    return audit.groupBy(utc_date(F.col("ts")).alias("log_date"), "action").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ip").alias("clients")
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
CLIENT_STATS_SQL = """
SELECT ip,
  CAST(count(*) FILTER (WHERE action = 'Blocked') AS BIGINT) AS blocks,
  CAST(count(*) FILTER (WHERE action = 'Unblock') AS BIGINT) AS unblocks,
  CAST(count(*) FILTER (WHERE action = 'Login Failure') AS BIGINT) AS login_failures,
  CAST(count(*) FILTER (WHERE action = 'Ignored') AS BIGINT) AS ignores,
  CAST(count(*) FILTER (WHERE action = 'Reset Counter') AS BIGINT) AS counter_resets,
  CAST(count(*) AS BIGINT) AS total
FROM audit_history GROUP BY ip"""

APPLY_RETENTION_SQL = """
WITH s AS (SELECT max(value) FILTER (WHERE setting_id = 5) AS days FROM login_policy)
SELECT a.ip, a.log_seq, a.ts, a.action, a.description FROM audit_history a, s
WHERE a.ts IS NULL OR s.days IS NULL OR s.days <= 0
   OR a.ts >= TIMESTAMPTZ '2026-03-30 12:00:00+00' - to_days(s.days)"""

AUDIT_LOG_ARCHIVE_SQL = """
WITH s AS (SELECT max(value) FILTER (WHERE setting_id = 5) AS days FROM login_policy)
SELECT a.ip, a.log_seq, a.ts, a.action, a.description, CAST(timezone('UTC', a.ts) AS DATE) AS log_date
FROM audit_history a, s
WHERE a.ts IS NULL OR s.days IS NULL OR s.days <= 0
   OR a.ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - to_days(s.days)"""

RULE_CHANGES_SQL = """
SELECT log_seq, ts, CASE WHEN action = 'Blocked' THEN 'add' ELSE 'remove' END AS op, ip,
       'failed-login block' AS rule_group, 'failed-login block - ' || ip AS rule_name
FROM audit_history WHERE action IN ('Blocked', 'Unblock')"""

DAILY_AUDIT_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date, action,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM audit_history GROUP BY ALL"""
