"""The Spark replay against a brute-force replay, plus hand-worked state-machine cases."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from authwatch.functions.text import norm_ip
from authwatch.operators.policy import Policy
from authwatch.operators.replay import Replay
from authwatch.plans import replay as replay_jobs
from authwatch.plans import sql_parts as q
from tests.brute_replay import replay as brute
from tests.support import duckdb_rows, norm

AS_OF = datetime(2026, 3, 30, 12, 0)


def _plain(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def _inputs(folder):
    _, failures = duckdb_rows(folder, f"{q.ACCEPTED}\nSELECT ip, ts, seq, message, FALSE FROM accepted")
    _, releases = duckdb_rows(
        folder,
        f"SELECT lower({q.utrim('ip')}), ts, seq FROM unblock_requests WHERE ip IS NOT NULL AND {q.utrim('ip')} <> ''",
    )
    _, cover = duckdb_rows(
        folder, f"{q.ACCEPTED},\n{q.RANGES.strip()},\n{q.coverage('accepted').strip()}\nSELECT ip, always, covered_from FROM coverage"
    )
    _, settings = duckdb_rows(folder, "SELECT setting_id, value FROM login_policy")
    return _plain(failures), _plain(releases), {r[0]: (r[1], norm(r[2])) for r in cover}, Policy.from_settings(dict(settings))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_replay_matches_brute_force(spark, data_root, size):
    folder = data_root / size
    failures, releases, allow, policy = _inputs(folder)
    expected_audit, expected_state = brute(failures, releases, allow, policy, AS_OF)
    replay = replay_jobs.replay_of(spark, str(folder))
    got = Counter(tuple(norm(v) for v in r) for r in replay.audit_log().select("ip", "log_seq", "ts", "action").collect())
    assert got == Counter(expected_audit)
    states = {
        r["ip"]: (r["blocked"], r["failures"], norm(r["last_failure_at"]), norm(r["unblock_at"]), norm(r["reset_at"]))
        for r in replay.client_state.collect()
    }
    assert states == expected_state


T0 = datetime(2026, 3, 2)


def _run(spark, minutes, policy=Policy(), requests=(), allow=None, risky=False, as_of_minutes=10_000):
    # Made-up failures of one address, at the given minutes after T0.
    rows = [(i + 1, T0 + timedelta(minutes=m), 18456, "203.0.113.9", "sa", "bad password") for i, m in enumerate(minutes)]
    failures = spark.createDataFrame(rows, "seq long, ts timestamp, event_code int, ip string, user_name string, message string")
    if risky:
        failures = failures.withColumn("event_code", failures.event_code * 0 + 17832)
    req = spark.createDataFrame(
        [(100 + i, T0 + timedelta(minutes=m), "203.0.113.9", None) for i, m in enumerate(requests)],
        "seq long, ts timestamp, ip string, user_name string",
    )
    cover = None
    if allow is not None:
        always, at = allow
        cover = spark.createDataFrame(
            [("203.0.113.9", True, always, None if always else T0 + timedelta(minutes=at))],
            "ip string, exact_entry boolean, always boolean, covered_from timestamp",
        )
    from pyspark.sql import functions as F

    r = Replay(failures, req, cover, policy, (T0 + timedelta(minutes=as_of_minutes)).isoformat(),
               risky=F.col("event_code") != 18456 if risky else None)
    log = [
        (row["action"], int((row["ts"] - T0).total_seconds() // 60))
        for row in r.audit_log().orderBy("log_seq").collect()
        if row["action"] != "Login Failure"
    ]
    return log, r.client_state.collect()


CASES = [
    ("basic", [0, 1, 2], {}, [("Blocked", 2), ("Unblock", 1442)]),
    ("moving deadline", [0, 14, 28], {}, [("Blocked", 28), ("Unblock", 1468)]),
    ("exactly on the deadline", [0, 15, 30], {}, [("Blocked", 30), ("Unblock", 1470)]),
    ("reset", [0, 1, 17], {}, [("Reset Counter", 16), ("Reset Counter", 32)]),
    ("failure while blocked", [0, 1, 2, 60], {}, [("Blocked", 2), ("Unblock", 1442)]),
    ("repeat offender", [0, 1, 2, 1500, 1501, 1502], {},
     [("Blocked", 2), ("Unblock", 1442), ("Blocked", 1502), ("Unblock", 4382)]),
    ("forgiven with one-day retention", [0, 1, 2, 1500, 1501, 1502], {"policy": Policy(retention_days=1)},
     [("Blocked", 2), ("Unblock", 1442), ("Blocked", 1502), ("Unblock", 2942)]),
    ("burst across an unblock", [0, 1, 2, 1440, 1441, 1443, 1444], {},
     [("Blocked", 2), ("Unblock", 1442), ("Reset Counter", 1459)]),
    ("allowlisted", [0, 1, 2, 3], {"allow": (True, None)}, [("Ignored", 2), ("Ignored", 3), ("Reset Counter", 18)]),
    ("request at 60", [0, 1, 2], {"requests": [60]}, [("Blocked", 2), ("Unblock", 60)]),
    ("allowlisted at 60", [0, 1, 2], {"allow": (False, 60)}, [("Blocked", 2), ("Unblock", 60)]),
    ("request while counting", [0, 1], {"requests": [5]}, [("Reset Counter", 16)]),
    ("packet error threshold 1", [0], {"risky": True}, [("Blocked", 0), ("Unblock", 1440)]),
]


@pytest.mark.parametrize("name,minutes,kwargs,expected", CASES, ids=[c[0] for c in CASES])
def test_state_machine_hand_cases(spark, name, minutes, kwargs, expected):
    log, _ = _run(spark, minutes, **kwargs)
    assert log == expected


def test_permanent_block_stays(spark):
    log, state = _run(spark, [0, 1, 2], policy=Policy(block_hours=None))
    assert log == [("Blocked", 2)]
    assert len(state) == 1 and state[0]["blocked"] and state[0]["unblock_at"] is None


def test_duplicate_copies_and_bucketed_numbering(spark):
    # Every failure delivered twice, across several hour buckets; numbering stays dense.
    minutes = [0, 0, 1, 1, 2, 2, 61, 61, 200, 200]
    rows = [(i // 2 + 1, T0 + timedelta(minutes=m), 18456, "198.51.100.7", "u", "m") for i, m in enumerate(minutes)]
    failures = spark.createDataFrame(rows, "seq long, ts timestamp, event_code int, ip string, user_name string, message string")
    r = Replay(failures, None, None, Policy(), (T0 + timedelta(days=10)).isoformat())
    log = [(row["log_seq"], row["action"]) for row in r.audit_log().orderBy("log_seq").collect()]
    assert [n for n, _ in log] == list(range(1, len(log) + 1))
    assert [a for _, a in log][:4] == ["Login Failure", "Login Failure", "Login Failure", "Blocked"]


def test_address_normalisation(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(norm_ip(F.lit(" 10.0.0.1\u00a0")).alias("x"), norm_ip(F.lit("2001:DB8::1")).alias("y")).first()
    assert (row["x"], row["y"]) == ("10.0.0.1", "2001:db8::1")
