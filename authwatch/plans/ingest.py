"""Ingest jobs: raw feed to accepted failures, and reports on what the guards reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.config import work_dir
from authwatch.operators import filters as flt
from authwatch.operators.normalize import hardened_address, legacy_address, parse_events
from authwatch.operators.policy import attach_policy as _attach_policy
from authwatch.operators.policy import with_reset_time as _with_reset_time
from authwatch.operators.policy import with_threshold as _with_threshold
from authwatch.functions.time import utc_date
from authwatch.plans import sql_parts as _q
from authwatch.plans.common import accepted_failures, tables, written
from authwatch.sources.tables import read_events as _read_events

FAILURE_COLUMNS = ["seq", "ts", "event_code", "ip", "user_name", "message"]


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with its declared schema; rows missing a key are invalid."""
    return _read_events(spark, f"{tables_dir.rstrip('/')}/login_events.parquet")


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed failures (legacy parsing), before any guard."""
    return parse_events(tables(spark, tables_dir)["login_events"], "legacy")


def drop_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.drop_local(normalize_events(spark, tables_dir))


def keep_monitored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return flt.keep_monitored(parse_events(t["login_events"]), t["monitored_events"])


def drop_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return flt.drop_excluded(parse_events(t["login_events"]), t["message_filters"])


def login_event_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "legacy"
) -> DataFrame:
    """Accepted failures with legacy parsing.

    Writes every raw row to ``events`` in ``out_dir`` (by default a new folder), in one pass:
    accepted failures in the part ``outcome=accepted``, and rows that a guard drops, with
    their payload and the first reason, in ``outcome=dropped``.
    """
    t = tables(spark, tables_dir)
    tagged = flt.quarantine_reasons(t["login_events"], t["monitored_events"], t["message_filters"], mode)
    dropped = F.col("reason").isNotNull()
    tagged = tagged.select(
        "seq", "ts", "event_code", *[F.when(~dropped, F.col(c)).alias(c) for c in ("ip", "user_name", "message")],
        F.when(dropped, F.col("payload")).alias("payload"), "reason", F.when(dropped, "dropped").otherwise("accepted").alias("outcome"),
    )
    events = written(tagged, f"{out_dir or work_dir(spark, 'ingest')}/events", by="outcome")
    return events.filter(F.col("outcome") == "accepted").select(FAILURE_COLUMNS)


def login_event_ingest_hardened(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted failures with hardened parsing (whole messages, trailing client tag); writes the same table."""
    return login_event_ingest(spark, tables_dir, out_dir, "hardened")


def quarantined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the ingest rejects, each with the first check it fails."""
    t = tables(spark, tables_dir)
    _, rejected = flt.split_accepted(t["login_events"], t["monitored_events"], t["message_filters"])
    return rejected


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence numbers delivered more than once, with their copy count."""
    raw = tables(spark, tables_dir)["login_events"]
    first = F.min_by(F.struct("ts", "event_code", "payload"), F.struct("ts", F.col("payload").isNotNull(), "payload"))
    grouped = raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), first.alias("r"))
    return grouped.filter(F.col("copies") > 1).select(
        "seq", "copies", F.col("r.ts").alias("ts"), F.col("r.event_code").alias("event_code"), F.col("r.payload").alias("payload")
    )


def spoofed_client_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose address differs between legacy and hardened parsing."""
    from authwatch.config import PARSED_CODES

    raw = tables(spark, tables_dir)["login_events"]
    parsed = raw.filter(F.col("event_code").isin(*PARSED_CODES) & F.col("payload").isNotNull()).select(
        "seq",
        "ts",
        legacy_address(F.col("payload")).alias("legacy_ip"),
        hardened_address(F.col("payload")).alias("hardened_ip"),
        F.get(F.split(F.col("payload"), ",", -1), 0).alias("user_field"),
    )
    usable = (F.col("legacy_ip") != "") & (F.col("hardened_ip") != "")
    return parsed.filter(usable & (F.col("legacy_ip") != F.col("hardened_ip")))


def excluded_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parsed failures (after the local and event-code guards) each exclusion text matches.

    The counting is a broadcast of the small filter table against the
    failures, aggregated per filter; per-filter partial counts are combined
    map-side before any shuffle.
    """
    t = tables(spark, tables_dir)
    failures = flt.keep_monitored(flt.drop_local(parse_events(t["login_events"])), t["monitored_events"])
    filters = t["message_filters"]
    usable = filters.filter(F.col("filter_text").isNotNull() & (F.col("filter_text") != ""))
    pairs = failures.select(F.lower(F.col("message")).alias("m")).join(
        F.broadcast(usable.select("filter_id", F.lower(F.col("filter_text")).alias("f"))),
        F.col("m").contains(F.col("f")),
    )
    counts = pairs.groupBy("filter_id").agg(F.count(F.lit(1)).alias("matched"))
    return filters.join(counts, "filter_id", "left").select(
        "filter_id", "filter_text", F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched")
    )


def event_code_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and accepted rows per UTC day and event code, from one pass."""
    t = tables(spark, tables_dir)
    tagged = flt.quarantine_reasons(t["login_events"], t["monitored_events"], t["message_filters"])
    return tagged.groupBy(utc_date(F.col("ts")).alias("day"), "event_code").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted")
    )


def late_event_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Records that arrive more than an hour behind the latest event time already seen.

    Lateness of a seq is the largest ts among smaller seqs minus its own ts.
    The running maximum is computed in two levels so no task sees the whole
    feed: seqs are cut into contiguous ranges (range partitioning), each
    range's own maximum and running maximum are computed, and each range is
    offset by the maximum of all earlier ranges (a small table of one row
    per range).
    """
    raw = tables(spark, tables_dir)["login_events"]
    distinct = raw.select("seq", "ts").dropDuplicates(["seq"])
    chunked = distinct.withColumn("_chunk", F.floor(F.col("seq") / F.lit(65536)).cast("long"))
    per_chunk = chunked.groupBy("_chunk").agg(F.max("ts").alias("_chunk_max"))
    before = per_chunk.withColumn(
        "_prior", F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_chunk", "_prior")
    within = F.max("ts").over(Window.partitionBy("_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    running = chunked.withColumn("_within", within).join(before, "_chunk")
    seen = F.greatest(F.col("_within"), F.col("_prior"))
    late = (F.unix_micros(seen) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    out = running.select("seq", "ts", F.greatest(F.coalesce(late, F.lit(0.0)), F.lit(0.0)).alias("lateness_seconds"))
    return out.filter(F.col("lateness_seconds") > threshold_seconds)


def attach_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted failures with the five effective policy settings."""
    t = tables(spark, tables_dir)
    return _attach_policy(accepted_failures(t).select("seq", "ts", "ip"), t["login_policy"])


def with_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold per accepted failure: 1 for packet errors and risky accounts."""
    t = tables(spark, tables_dir)
    out = _with_threshold(accepted_failures(t), t["login_policy"], t["accounts"])
    return out.select("seq", "ts", "ip", "user_name", "threshold")


def with_reset_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter reset time of each accepted failure."""
    t = tables(spark, tables_dir)
    return _with_reset_time(accepted_failures(t).select("seq", "ts", "ip"), t["login_policy"])


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

READ_EVENTS_SQL = """
SELECT seq, ts, event_code, payload FROM login_events
WHERE seq IS NOT NULL AND ts IS NOT NULL AND event_code IS NOT NULL"""

NORMALIZE_EVENTS_SQL = f"WITH {_q.LEGACY_PARSE.strip()}\nSELECT * FROM normalized"

DROP_LOCAL_SQL = f"WITH {_q.LEGACY_PARSE.strip()}\nSELECT * FROM normalized WHERE ip <> '<local machine>'"

KEEP_MONITORED_SQL = f"""WITH {_q.LEGACY_PARSE.strip()}
SELECT * FROM normalized WHERE event_code IN (SELECT event_code FROM monitored_events WHERE enabled)"""

DROP_EXCLUDED_SQL = f"""WITH {_q.LEGACY_PARSE.strip()},
{_q.FILTERS.strip()}
SELECT * FROM normalized n WHERE NOT EXISTS (SELECT 1 FROM texts WHERE contains(lower(n.message), texts.t))"""

LOGIN_EVENT_INGEST_SQL = f"{_q.ACCEPTED}\nSELECT * FROM accepted"

LOGIN_EVENT_INGEST_HARDENED_SQL = f"""WITH {_q.HARDENED_PARSE.strip()},
{_q.FILTERS.strip()},
accepted AS ({_q.accepted("hnormalized")})
SELECT * FROM accepted"""

QUARANTINED_EVENTS_SQL = f"""WITH {_q.LEGACY_PARSE.strip()},
{_q.FILTERS.strip()},
tagged AS (
  SELECT seq, ts, event_code, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN event_code NOT IN (18456, 17828, 17832, 17836) THEN 'unsupported_code'
         WHEN ip IS NULL OR ip = '' THEN 'no_address'
         WHEN ip = '<local machine>' THEN 'local'
         WHEN event_code NOT IN (SELECT event_code FROM monitored) THEN 'not_monitored'
         WHEN EXISTS (SELECT 1 FROM texts WHERE contains(lower(message), texts.t)) THEN 'excluded'
    END AS reason
  FROM parsed_all
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

REDELIVERED_EVENTS_SQL = """
SELECT seq, CAST(count(*) AS BIGINT) AS copies,
       arg_min(ts, (ts, payload IS NOT NULL, payload)) AS ts,
       arg_min(event_code, (ts, payload IS NOT NULL, payload)) AS event_code,
       arg_min(payload, (ts, payload IS NOT NULL, payload)) AS payload
FROM login_events WHERE seq IS NOT NULL AND ts IS NOT NULL AND event_code IS NOT NULL
GROUP BY seq HAVING count(*) > 1"""

SPOOFED_CLIENT_TAGS_SQL = f"""WITH {_q.LEGACY_PARSE.strip()},
both_ways AS (SELECT seq, ts, ip AS legacy_ip, {_q.hardened_ip("f", _q.last_tag_index("f"))} AS hardened_ip, f[1] AS user_field
              FROM parsed)
SELECT * FROM both_ways WHERE legacy_ip <> '' AND hardened_ip <> '' AND legacy_ip <> hardened_ip"""

EXCLUDED_MESSAGE_COUNTS_SQL = f"""WITH {_q.LEGACY_PARSE.strip()},
guarded AS (SELECT * FROM normalized WHERE ip <> '<local machine>'
            AND event_code IN (SELECT event_code FROM monitored_events WHERE enabled))
SELECT m.filter_id, m.filter_text,
       CAST((SELECT count(*) FROM guarded g
             WHERE m.filter_text IS NOT NULL AND m.filter_text <> ''
               AND contains(lower(g.message), lower(m.filter_text))) AS BIGINT) AS matched
FROM message_filters m"""

EVENT_CODE_DAILY_SQL = f"""{_q.ACCEPTED},
acc AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, event_code, count(*) AS n FROM accepted GROUP BY ALL)
SELECT r.day, r.event_code, r.raw_rows, CAST(coalesce(acc.n, 0) AS BIGINT) AS accepted
FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, event_code, CAST(count(*) AS BIGINT) AS raw_rows FROM raw GROUP BY ALL) r
LEFT JOIN acc USING (day, event_code)"""

LATE_EVENT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT seq, ts FROM login_events WHERE seq IS NOT NULL AND ts IS NOT NULL AND event_code IS NOT NULL),
l AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM s)
SELECT seq, ts, greatest(coalesce(epoch_us(seen) - epoch_us(ts), 0), 0) / 1e6 AS lateness_seconds
FROM l WHERE (epoch_us(seen) - epoch_us(ts)) / 1e6 > 3600"""

ATTACH_POLICY_SQL = f"""{_q.ACCEPTED},
{_q.POLICY.strip()}
SELECT a.seq, a.ts, a.ip, s.reset_minutes, s.threshold, s.block_hours, s.penalty_hours, s.retention_days
FROM accepted a CROSS JOIN settings s"""

WITH_THRESHOLD_SQL = f"""{_q.ACCEPTED},
{_q.POLICY.strip()},
risky AS (SELECT DISTINCT lower(user_name) AS u FROM accounts WHERE coalesce(disabled, FALSE) OR coalesce(is_admin, FALSE))
SELECT a.seq, a.ts, a.ip, a.user_name,
       CAST(CASE WHEN a.event_code IN (17828, 17832, 17836) OR lower(a.user_name) IN (SELECT u FROM risky) THEN 1
                 ELSE s.threshold END AS INTEGER) AS threshold
FROM accepted a CROSS JOIN settings s"""

WITH_RESET_TIME_SQL = f"""{_q.ACCEPTED},
{_q.POLICY.strip()}
SELECT a.seq, a.ts, a.ip, a.ts + to_minutes(s.reset_minutes) AS reset_at
FROM accepted a CROSS JOIN settings s"""
