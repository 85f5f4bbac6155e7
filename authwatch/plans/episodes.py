"""Episode jobs: counting runs, their summaries, hourly peaks and allowlist ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import work_dir
from authwatch.operators import episodes as ep
from authwatch.operators.policy import effective_policy
from authwatch.plans import sql_parts as _q
from authwatch.plans.common import accepted_failures, failure_coverage, tables, written
from authwatch.sources.tables import Tables


def _episodes(t: Tables, failures: DataFrame) -> DataFrame:
    settings = F.broadcast(effective_policy(t["login_policy"]))
    with_policy = failures.crossJoin(settings.select("reset_minutes", "threshold"))
    return ep.failure_episodes(with_policy, F.col("reset_minutes"))


def failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return _episodes(t, accepted_failures(t)).select("ip", "seq", "ts", "user_name", "episode", "running_count")


def attack_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    episodes = _episodes(t, accepted_failures(t))
    summary = ep.attack_episodes(episodes.select("ip", "episode", "ts", "user_name"), F.lit(0))
    settings = F.broadcast(effective_policy(t["login_policy"]).select("threshold"))
    return summary.drop("reached_threshold").crossJoin(settings).select(
        "ip",
        "episode",
        "started_at",
        "ended_at",
        "failures",
        "distinct_users",
        (F.col("failures") >= F.col("threshold")).alias("reached_threshold"),
    )


def high_rate_clients(spark: SparkSession, tables_dir: str, minimum: int = 100) -> DataFrame:
    """Addresses with at least ``minimum`` failures within some trailing hour."""
    t = tables(spark, tables_dir)
    return ep.peak_hourly(accepted_failures(t), minimum)


def ignored_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An ignore row for each failure of an allowlisted address at or over the threshold.

    Counts are the episode running counts, so this is the reference's rule
    for addresses that are allowlisted at the failure time. The feed is parsed
    once, and only failures of addresses that the allowlist ever covers are numbered.
    """
    t = tables(spark, tables_dir)
    failures = written(accepted_failures(t).select("ip", "seq", "ts"), work_dir(spark, "failures"))
    cover = failure_coverage(t, failures).select("ip", "always", "covered_from")
    covered = written(failures.join(cover, "ip"), work_dir(spark, "covered-failures"))
    episodes = _episodes(t, covered)
    allowed = F.col("always") | (F.col("covered_from") <= F.col("ts"))
    hit = episodes.filter(allowed & (F.col("running_count") >= F.col("threshold")))
    from authwatch.functions.text import plural

    return hit.select(
        "ip",
        "seq",
        "ts",
        F.col("running_count").alias("failures"),
        F.concat(
            F.lit("Client "), F.col("ip"), F.lit(" is allowlisted; "), plural(F.col("running_count"), "failed login"),
            F.lit(" ignored."),
        ).alias("description"),
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

_EPISODES = f"""{_q.ACCEPTED},
{_q.POLICY.strip()},
gaps AS (
  SELECT a.*, s.threshold,
         CASE WHEN lag(a.ts) OVER w IS NULL
                OR epoch_us(a.ts) - epoch_us(lag(a.ts) OVER w) > s.reset_minutes * 60000000 THEN 1 ELSE 0 END AS start
  FROM accepted a, settings s
  WINDOW w AS (PARTITION BY a.ip ORDER BY a.ts, a.seq)
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY ip ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS episode FROM gaps
),
episodes AS (
  SELECT *, row_number() OVER (PARTITION BY ip, episode ORDER BY ts, seq) AS running_count FROM numbered
)"""

FAILURE_EPISODES_SQL = f"""{_EPISODES}
SELECT ip, seq, ts, user_name, CAST(episode AS BIGINT) AS episode, CAST(running_count AS BIGINT) AS running_count
FROM episodes"""

ATTACK_EPISODES_SQL = f"""{_EPISODES}
SELECT ip, CAST(episode AS BIGINT) AS episode, min(ts) AS started_at, max(ts) AS ended_at,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT user_name) AS BIGINT) AS distinct_users,
       count(*) >= any_value(threshold) AS reached_threshold
FROM episodes GROUP BY ip, episode"""

HIGH_RATE_CLIENTS_SQL = f"""{_q.ACCEPTED},
counted AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts)
                               RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS n
  FROM accepted
)
SELECT ip, CAST(max(n) AS BIGINT) AS peak_hourly, arg_min(ts, (-n, ts)) AS peak_at
FROM counted GROUP BY ip HAVING max(n) >= 100"""
