"""Allowlist jobs: address keys, subnet inventory, ranges, expansion, matching, merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import work_dir
from authwatch.operators import allowlist as al
from authwatch.plans import sql_parts as _q
from authwatch.plans.common import accepted_failures, failure_coverage, tables, written


def address_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses with their IPv4 number and canonical dotted text."""
    clients = tables(spark, tables_dir)["client_status"]
    return al.address_keys(clients.select("ip"))


def subnet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.subnet_inventory(tables(spark, tables_dir)["interfaces"])


def allowlist_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.allowlist_ranges(tables(spark, tables_dir)["cidr_requests"])


def allowlist_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return al.expand_ranges(t["allowlist"], t["cidr_requests"])


def allowlist_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The range table, from range requests and the fleet's subnets.

    Writes it to ``ranges`` in ``out_dir`` (by default a new folder), and the inputs that give
    no range to ``rejected``, each with the reason.
    """
    t = tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "allowlist")
    written(al.rejected_build_inputs(t["cidr_requests"], t["interfaces"]), f"{out}/rejected")
    return written(al.build_ranges(t["cidr_requests"], t["interfaces"]), f"{out}/ranges")


def allowlist_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each failing address, whether and from when the allowlist covers it."""
    t = tables(spark, tables_dir)
    # Exact entries and ranges are matched apart; the feed is parsed once for both.
    addresses = written(accepted_failures(t).select("ip").distinct(), work_dir(spark, "addresses"))
    return failure_coverage(t, addresses)


def allowlist_range_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.merge_ranges(tables(spark, tables_dir)["cidr_requests"])


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
ADDRESS_KEYS_SQL = f"""
SELECT ip, {_q.ipv4_num("ip")} AS ip_num, {_q.ipv4_text(_q.ipv4_num("ip"))} AS ip_text FROM client_status"""

ALLOWLIST_RANGES_SQL = f"""WITH {_q.RANGES.strip()}
SELECT seq, lo, hi, CAST(prefix_len AS INTEGER) AS prefix_len,
       coalesce(description, {_q.ipv4_text("lo")} || '/' || CAST(prefix_len AS VARCHAR)) AS description, added_at
FROM ranges"""

ALLOWLIST_MATCH_SQL = f"""{_q.ACCEPTED},
{_q.RANGES.strip()},
{_q.coverage("accepted").strip()}
SELECT * FROM coverage"""
