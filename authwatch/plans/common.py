"""Shared inputs of the jobs: table access, accepted failures, policy, allowlist coverage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import allowlist as al
from authwatch.operators.filters import accept
from authwatch.operators.policy import Policy, load_policy
from authwatch.sources.day_log import by_day_and_address
from authwatch.sources.tables import Tables

# Time the replay stops and the final deadline check runs (UTC).
DEFAULT_AS_OF = "2026-03-30 12:00:00"
# Time the carried-over client state and audit history describe (UTC).
DEFAULT_STATE_AT = "2026-03-01 00:00:00"


def written(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path``, partitioned by ``by``, and read it back.

    A folder that exists is refused, so no run removes the results of another.
    """
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def appended(df: DataFrame, path: str, key: str) -> DataFrame:
    """Add the rows of ``df`` whose ``key`` the daily log at ``path`` lacks, and read the table back.

    Running a job again, also after it broke off, adds nothing twice.
    """
    reader = df.sparkSession.read.schema(df.schema)
    new = df
    try:
        new = df.join(reader.parquet(path).select(key).distinct(), key, "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    by_day_and_address(new).mode("append").parquet(path)
    return reader.parquet(path).select(df.columns)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def accepted_failures(t: Tables, mode: str = "legacy") -> DataFrame:
    """Accepted failures of the raw feed (parse, drop local, unmonitored, excluded)."""
    return accept(t["login_events"], t["monitored_events"], t["message_filters"], mode)


def policy_of(t: Tables) -> Policy:
    return load_policy(t["login_policy"])


def failure_coverage(t: Tables, failures: DataFrame) -> DataFrame:
    """Allowlist coverage of the addresses that fail."""
    return al.coverage(failures.select("ip"), t["allowlist"], t["cidr_requests"])


def client_keys(clients: DataFrame) -> DataFrame:
    """Client rows plus ``_key``: their address trimmed and lower-cased."""
    from authwatch.functions.text import norm_ip

    return clients.withColumn("_key", norm_ip(F.col("ip")))
