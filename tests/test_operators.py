"""Operators on small made-up rows, including edge cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from authwatch.functions.ip import ipv4_number, netmask_prefix
from authwatch.operators import allowlist as al
from authwatch.operators import audit as au
from authwatch.operators import filters as flt
from authwatch.operators.normalize import parse_events


def test_ipv4_keys(spark):
    df = spark.createDataFrame([("192.0.2.1",), ("255.255.255.255",), ("1.2.3.999",), ("2001:db8::1",), (" 010.0.0.1 ",)], "ip string")
    got = [r[0] for r in df.select(ipv4_number(F.col("ip"))).collect()]
    assert got == [3221225985, 4294967295, None, None, 167772161]


def test_netmask_prefix(spark):
    df = spark.createDataFrame([("255.255.255.0",), ("255.0.255.0",), ("128.0.0.0",), ("255.255.255.255",), ("0.0.0.0",), (None,)], "m string")
    assert [r[0] for r in df.select(netmask_prefix(F.col("m"))).collect()] == [24, None, 1, 32, None, None]


def test_ranges_and_expansion(spark):
    requests = spark.createDataFrame(
        [(1, None, "192.0.2.77", 30, None), (2, None, "192.0.2.77", 30, None), (3, None, "10.0.0.1", 0, "bad")],
        "seq long, added_at timestamp, ip string, prefix_len int, description string",
    )
    ranges = al.allowlist_ranges(requests).orderBy("seq").collect()
    assert [(r["lo"], r["hi"], r["description"]) for r in ranges] == [
        (3221226060, 3221226063, "192.0.2.76/30"),
        (3221226060, 3221226063, "192.0.2.76/30"),
    ]
    allowlist = spark.createDataFrame([(" 192.0.2.79 ", "listed")], "ip string, description string")
    expanded = {(r["ip"], r["description"]) for r in al.expand_ranges(allowlist, requests).collect()}
    assert expanded == {
        (" 192.0.2.79 ", "listed"), ("192.0.2.76", "192.0.2.76/30"), ("192.0.2.77", "192.0.2.76/30"), ("192.0.2.78", "192.0.2.76/30"),
    }


def test_exclusions_ignore_case_and_skip_empty(spark):
    filters = spark.createDataFrame([(1, ""), (2, "ABC"), (3, None)], "filter_id int, filter_text string")
    failures = spark.createDataFrame([("xabcx",), ("y",), (None,)], "message string")
    kept = [r[0] for r in flt.drop_excluded(failures, filters).collect()]
    assert sorted(kept, key=lambda m: (m is None, m)) == ["y", None]


def test_parse_legacy_and_hardened(spark):
    # Made-up payloads; the second forges a client tag in the user name field.
    raw = spark.createDataFrame(
        [
            (1, datetime(2026, 3, 2), 18456, "sa, one, two, [CLIENT: 192.0.2.1]"),
            (2, datetime(2026, 3, 2), 18456, "[CLIENT: 192.0.2.9], bad, [CLIENT: 192.0.2.1]"),
            (3, datetime(2026, 3, 2), 17832, "[CLIENT: 192.0.2.1]"),
            (4, datetime(2026, 3, 2), 18453, "sa, bad, [CLIENT: 192.0.2.1]"),
            (5, datetime(2026, 3, 2), 18456, "sa, bad"),
        ],
        "seq long, ts timestamp, event_code int, payload string",
    )
    legacy = {r["seq"]: (r["ip"], r["user_name"], r["message"]) for r in parse_events(raw, "legacy").collect()}
    hardened = {r["seq"]: (r["ip"], r["user_name"], r["message"]) for r in parse_events(raw, "hardened").collect()}
    assert legacy[1] == ("192.0.2.1", "sa", "one") and hardened[1] == ("192.0.2.1", "sa", "one, two")
    assert legacy[2][0] == "192.0.2.9" and hardened[2][0] == "192.0.2.1"
    assert legacy[3][1] is None and legacy[3][2]
    assert 4 not in legacy and 5 not in legacy


def test_retention_boundary(spark):
    audit = spark.createDataFrame(
        [("a", 1, datetime(2026, 3, 20, 12), "Blocked", "x"), ("a", 2, datetime(2026, 3, 20, 11, 59, 59, 999999), "Blocked", "x"),
         ("a", 3, None, "Blocked", "x")],
        "ip string, log_seq long, ts timestamp, action string, description string",
    )
    settings = spark.createDataFrame([(10,)], "retention_days int")
    kept = sorted(r["log_seq"] for r in au.apply_retention(audit, settings, F.lit(datetime(2026, 3, 30, 12))).collect())
    assert kept == [1, 3]
