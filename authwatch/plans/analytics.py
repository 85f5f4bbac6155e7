"""Attack analytics over accepted failures: accounts tried, heavy hitters, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.functions.time import utc_date
from authwatch.operators import geo
from authwatch.plans import sql_parts as _q
from authwatch.plans.common import accepted_failures, tables


def targeted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account names attackers try most, with spread and account flags.

    Failures are aggregated per lower-cased user name first (partial
    aggregation before the shuffle); only the aggregate meets the accounts.
    """
    t = tables(spark, tables_dir)
    failures = accepted_failures(t).filter(F.col("user_name").isNotNull())
    per_user = failures.groupBy(F.lower(F.col("user_name")).alias("user_key")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("ip").alias("distinct_ips"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    accounts = t["accounts"].groupBy(F.lower(F.col("user_name")).alias("user_key")).agg(
        F.max(F.coalesce(F.col("is_admin"), F.lit(False))).alias("is_admin"),
        F.max(F.coalesce(F.col("disabled"), F.lit(False))).alias("disabled"),
        F.lit(True).alias("known"),
    )
    joined = per_user.join(accounts, "user_key", "left")
    return joined.select(
        "user_key", "failures", "distinct_ips", "first_seen", "last_seen",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("is_admin"), F.lit(False)).alias("is_admin"),
        F.coalesce(F.col("disabled"), F.lit(False)).alias("disabled"),
    )


def heavy_hitter_addresses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Daily top ``k`` addresses by accepted failures.

    Counts per (day, address) are exact here: the partial aggregate is the
    map-side combine of the shuffle, so a flooding address costs one row per
    task, and the per-day ranking runs over one row per address. The result
    is within any error bound the report allows.
    """
    t = tables(spark, tables_dir)
    counts = accepted_failures(t).groupBy(utc_date(F.col("ts")).alias("day"), "ip").agg(
        F.count(F.lit(1)).alias("failures")
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.col("failures").desc(), F.col("ip")))
    )
    return ranked.filter(F.col("rank") <= k).select("day", F.col("rank").cast("int").alias("rank"), "ip", "failures")


def _country_codes(t) -> DataFrame:
    return geo.dimension(t["geo_responses"]).select("ip", "country_code")


def approx_failure_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of failures per address, by country.

    ``percentile_approx`` keeps a bounded sketch per country (relative rank
    error 1/accuracy), merged across tasks, so no country's addresses are
    gathered into one place.
    """
    t = tables(spark, tables_dir)
    per_ip = accepted_failures(t).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    joined = per_ip.join(_country_codes(t), "ip", "left")
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("ips"),
        F.percentile_approx("n", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("n", 0.95, accuracy).cast("long").alias("p95"),
    )


def approx_distinct_attackers_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct failing addresses per UTC day and country (HyperLogLog++)."""
    t = tables(spark, tables_dir)
    failures = accepted_failures(t).join(_country_codes(t), "ip", "left")
    return failures.groupBy(utc_date(F.col("ts")).alias("day"), "country_code").agg(
        F.approx_count_distinct("ip", rsd).alias("distinct_ips"), F.count(F.lit(1)).alias("failures")
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
TARGETED_ACCOUNTS_SQL = f"""{_q.ACCEPTED},
acc AS (SELECT lower(user_name) AS k, bool_or(coalesce(is_admin, FALSE)) AS is_admin,
               bool_or(coalesce(disabled, FALSE)) AS disabled FROM accounts GROUP BY 1)
SELECT lower(a.user_name) AS user_key, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT a.ip) AS BIGINT) AS distinct_ips, min(a.ts) AS first_seen, max(a.ts) AS last_seen,
       any_value(acc.k IS NOT NULL) AS known, coalesce(any_value(acc.is_admin), FALSE) AS is_admin,
       coalesce(any_value(acc.disabled), FALSE) AS disabled
FROM accepted a LEFT JOIN acc ON acc.k = lower(a.user_name)
WHERE a.user_name IS NOT NULL GROUP BY 1"""

HEAVY_HITTER_ADDRESSES_SQL = f"""{_q.ACCEPTED},
c AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, ip, count(*) AS n FROM accepted GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, ip) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, ip, CAST(n AS BIGINT) AS failures FROM r WHERE rank <= 10"""
