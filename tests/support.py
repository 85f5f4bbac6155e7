"""Helpers to compare a Spark result with a reference result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

TABLES = (
    "login_events", "login_policy", "monitored_events", "message_filters", "allowlist", "cidr_requests",
    "interfaces", "unblock_requests", "geo_responses", "accounts", "client_status", "audit_history",
)


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def duckdb_rows(data_dir: Path, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir / (name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, data_dir: Path, sql: str, label: str = "") -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, f"{label}: columns {spark_df.columns} != {cols}"
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {sum((a - b).values())} extra rows {extra}; {sum((b - a).values())} missing {missing}")
