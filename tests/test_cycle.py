"""The block cycle on stored state, and releases by user name, against a brute-force replay."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from authwatch.operators.policy import Policy
from authwatch.operators.replay import Replay, packed, replay_stream, user_release_inputs
from authwatch.plans import cycle
from authwatch.plans import replay as replay_jobs
from authwatch.plans import sql_parts as q
from tests.brute_replay import replay as brute
from tests.support import duckdb_rows, norm
from tests.test_replay import AS_OF, _inputs, _plain

START = datetime(2026, 3, 1)
T0 = datetime(2026, 3, 2)
FAILURES = "seq long, ts timestamp, ip string, user_name string, message string"


def logged(df):
    return Counter(tuple(norm(v) for v in r) for r in df.select("ip", "log_seq", "ts", "action").collect())


def expected_cycle(folder):
    failures, releases, allow, policy = _inputs(folder)
    _, more = duckdb_rows(
        folder,
        f"WITH accepted AS (SELECT lower({q.utrim('ip')}) AS ip FROM client_status),\n{q.RANGES.strip()},\n"
        f"{q.coverage('accepted').strip()}\nSELECT ip, always, covered_from FROM coverage",
    )
    allow |= {r[0]: (r[1], norm(r[2])) for r in more}
    key = f"lower({q.utrim('ip')})"
    _, states = duckdb_rows(folder, f"SELECT {key}, ip, failures, blocked OR rule_name IS NOT NULL, unblock_at, reset_at FROM client_status ORDER BY ip DESC")
    held = {r[0]: (r[2], r[3], r[4] if r[3] else r[5]) for r in _plain(states)}
    past = defaultdict(list)
    for ip, ts in _plain(duckdb_rows(folder, f"SELECT {key}, ts FROM audit_history WHERE action = 'Blocked'")[1]):
        past[ip].append(ts)
    new = lambda rows: [r for r in rows if r[1] > START]
    return brute(new(failures), new(releases), allow, policy, AS_OF, start=START, held=held, past=past)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_cycle_in_one_run_and_in_parts(spark, data_root, tmp_path, size):
    folder = data_root / size
    audit, states = expected_cycle(folder)
    whole, parts = f"file://{tmp_path}/whole", f"file://{tmp_path}/parts"
    assert logged(cycle.block_decisions_from_state(spark, str(folder), store=whole)) == Counter(audit)
    state = lambda store: {
        r["ip"]: (r["blocked"], r["failures"], norm(r["unblock_at"]), norm(r["reset_at"]), norm(r["last_failure_at"]))
        for r in cycle.latest_snapshot(spark, f"{store}/client_state").collect()
    }
    assert {ip: s[:4] for ip, s in state(whole).items()} == {ip: (s[0], s[1], s[3], s[4]) for ip, s in states.items()}

    for as_of in ("2026-03-09 07:30:00", "2026-03-09 07:30:00", "2026-03-20 00:00:00", "2026-03-30 12:00:00"):
        cycle.block_decisions_from_state(spark, str(folder), as_of, store=parts)
    log = cycle.read_batches(spark, f"{parts}/audit_log")
    assert Counter((r[0], *r[2:]) for r in logged(log).elements()) == Counter((r[0], *r[2:]) for r in audit)
    assert state(parts) == state(whole)
    details = lambda store: cycle.latest_snapshot(spark, f"{store}/failure_details").select("ip", "seq", "ts", "user_name")
    assert details(parts).exceptAll(details(whole)).isEmpty() and details(whole).exceptAll(details(parts)).isEmpty()
    retained = cycle.retained_log(spark, str(folder), parts)
    assert 0 < retained.count() < cycle.whole_log(cycle.tables(spark, str(folder)), parts).count()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_releases_by_user_name_match_brute_force(spark, data_root, size):
    folder = data_root / size
    _, releases, allow, policy = _inputs(folder)
    name = f"lower({q.utrim('user_name')})"
    failures = _plain(duckdb_rows(folder, f"{q.ACCEPTED}\nSELECT ip, ts, seq, {name}, FALSE FROM accepted")[1])
    named = _plain(duckdb_rows(folder, f"SELECT {name}, ts, seq FROM unblock_requests WHERE {name} <> ''")[1])
    audit, _ = brute(failures, releases, allow, policy, AS_OF, named=named)
    assert logged(replay_jobs.blocked_user_release_replay(spark, str(folder))) == Counter(audit)


def test_a_request_releases_only_episodes_that_used_the_name(spark):
    # Made-up failures: (minute, address, user name); each address is blocked at its third.
    said = [(0, "a", "Root"), (1, "a", "x"), (2, "a", "x"), (0, "b", "x"), (1, "b", "x"), (2, "b", "x"), (5, "b", " ROOT "),
            (0, "c", "root"), (100, "c", "x"), (101, "c", "x"), (102, "c", "x")]
    at = lambda minute: T0 + timedelta(minutes=minute)
    failures = spark.createDataFrame([(i, at(m), ip, user, "m") for i, (m, ip, user) in enumerate(said)], FAILURES)
    asked = [(1, at(4), None, "root"), (2, at(200), None, "root"), (3, at(201), None, " "), (4, at(3 * 1440), None, "root")]
    requests = spark.createDataFrame(asked, "seq long, ts timestamp, ip string, user_name string")
    as_of = at(10_000).isoformat()
    replay = Replay(failures, requests, None, Policy(), as_of, more=user_release_inputs(failures, requests, as_of))
    ends = {r["ip"]: int((r["ts"] - T0).total_seconds() // 60) for r in replay.decisions.where("action = 'Unblock'").collect()}
    assert ends == {"a": 4, "b": 200, "c": 102 + 1440}


def test_a_flooding_address_has_one_row_per_active_minute(spark):
    rows = spark.range(30_000).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.lit(1_772_400_000) + F.col("id") % 600).alias("ts"),
        F.when(F.col("id") % 2 == 0, "198.51.100.7").otherwise(F.concat(F.lit("h"), "id")).alias("ip"),
    )
    packs = packed(replay_stream(rows, None, None, "2026-03-30")).where("ip = '198.51.100.7'").collect()
    assert len(packs) == 10 and sum(len(p["inputs"]) for p in packs) == 15_000
    assert all(p["inputs"] == sorted(p["inputs"], key=lambda x: (x["t"], x["seq"])) for p in packs)
