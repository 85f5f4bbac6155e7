"""State, archive and source behaviour on small made-up rows, with expected values written by hand."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from authwatch import schemas
from authwatch.functions.time import lit_ts
from authwatch.operators import allowlist as al
from authwatch.operators import state as st
from authwatch.operators.audit import with_log_date
from authwatch.operators.episodes import peak_hourly
from authwatch.plans import allowlist, audit, episodes, ingest, replay, state
from authwatch.sources.day_log import by_day_and_address, purge
from authwatch.sources.tables import SchemaMismatch, read_table


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 2, n, hour)


def test_release_is_never_before_the_state(spark):
    allowlist = spark.createDataFrame([("10.0.0.1", "x")], "ip string, description string")
    ranges = spark.createDataFrame(
        [(1, day(20), "10.0.0.0", 24, "r")], "seq long, added_at timestamp, ip string, prefix_len int, description string"
    )
    clients = spark.createDataFrame([("10.0.0.1",), ("10.0.0.2",), ("10.0.1.1",)], "ip string")
    cover = al.coverage(clients, allowlist, ranges)
    found = st.allowlist_releases(cover, lit_ts("2026-03-01 00:00:00"), lit_ts("2026-03-30 00:00:00"))
    assert {r["_key"]: r["_at"] for r in found.collect()} == dict.fromkeys(("10.0.0.1", "10.0.0.2"), dt.datetime(2026, 3, 1))


def test_user_request_releases_once_per_address(spark):
    requests = spark.createDataFrame(
        [(day(2), " SA "), (day(4), "sa"), (day(6), "sa"), (day(5), "bob"), (day(5), None)], "ts timestamp, user_name string"
    )
    failures = spark.createDataFrame(
        [("a", "sa", day(3)), ("a", "sa", day(5)), ("b", "Sa", day(4)), ("c", "sa", day(7)), ("d", "bob", day(1)), ("e", None, day(1))],
        "ip string, user_name string, ts timestamp",
    )
    found = st.user_releases(requests, failures, lit_ts("2026-01-01 00:00:00"), lit_ts("2026-03-01 00:00:00")).collect()
    assert sorted((r["_key"], r["_at"]) for r in found) == [("a", day(4)), ("b", day(4)), ("d", day(5))]


def test_peak_hourly_counts_the_trailing_hour(spark):
    rng = random.Random(4)
    start = day(3)
    times = {ip: [start + dt.timedelta(seconds=rng.randrange(0, 20_000, 600)) for _ in range(60)] for ip in "ab"}
    rows = [(ip, t) for ip, found in times.items() for t in found] + [("c", start)]
    expected = {}
    for ip, found in times.items():
        counts = {t: sum(t - dt.timedelta(hours=1) <= x <= t for x in found) for t in found}
        best = max(counts.values())
        expected[ip] = (best, min(t for t, n in counts.items() if n == best))
    got = peak_hourly(spark.createDataFrame(rows, "ip string, ts timestamp"), minimum=2).collect()
    assert {r["ip"]: (r["peak_hourly"], r["peak_at"]) for r in got} == expected


def test_a_file_with_other_types_is_rejected(spark, scratch):
    table = spark.createDataFrame([("a", "b")], "ip string, description string")
    table.write.parquet(f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t", schemas.TABLES["allowlist"]).count() == 1
    table.withColumn("ip", F.lit(5)).write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch}/t", schemas.TABLES["allowlist"])


def test_jobs_write_their_outputs(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    proposals = state.decide_blocks(spark, folder, out_dir=f"{scratch}/decide")
    removals = state.sweep_expired(spark, folder, out_dir=f"{scratch}/sweep")
    for _ in range(2):  # a second run adds nothing
        archive = audit.audit_log_archive(spark, folder, out_dir=f"{scratch}/archive")
    before = spark.read.parquet(f"{folder}/client_status.parquet")
    blocked = spark.read.parquet(f"{scratch}/decide/client_state")
    assert blocked.count() == before.count()
    assert blocked.join(proposals, "ip").where("not blocked or reset_at is not null").count() == 0
    assert spark.read.parquet(f"{scratch}/sweep/client_state").count() + removals.count() == before.count()
    assert archive.count() == archive.select("log_seq").distinct().count() > 0
    assert len(list((scratch / "archive").glob("log_date=*"))) == archive.select("log_date").distinct().count()


def test_confirmed_blocks_are_logged(spark, data_root, scratch):
    found = state.confirm_blocks(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/confirm").where("confirmed")
    logged = spark.read.parquet(f"{scratch}/confirm/audit_rows")
    assert sorted(r["ip"] for r in logged.collect()) == sorted(r["ip"] for r in found.collect()) != []


def test_replay_writes_all_its_outputs(spark, data_root, scratch):
    log = replay.block_decision_replay(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/replay")
    counts = {r["action"]: r["count"] for r in log.groupBy("action").count().collect()}
    read = lambda name: spark.read.parquet(f"{scratch}/replay/{name}")
    assert read("audit_log").count() == sum(counts.values())
    assert read("rule_changes").count() == counts["Blocked"] + counts["Unblock"]
    assert read("client_state").where("blocked").count() == counts["Blocked"] - counts["Unblock"]
    assert read("failure_details").select("ip").distinct().count() == read("client_state").count()


def test_ingest_keeps_accepted_and_dropped_rows_apart(spark, data_root, scratch):
    accepted = ingest.login_event_ingest(spark, f"{data_root}/odd", f"{scratch}/out")
    events = spark.read.parquet(f"{scratch}/out/events")
    counts = {r["outcome"]: r["count"] for r in events.groupBy("outcome").count().collect()}
    assert counts == {"accepted": accepted.count(), "dropped": ingest.quarantined_events(spark, f"{data_root}/odd").count()}
    assert sum(counts.values()) == spark.read.parquet(f"{data_root}/odd/login_events.parquet").count()
    assert events.where("(reason is null) != (outcome = 'accepted')").isEmpty()


def tables_with(spark, folder, **rows):
    """Write made-up rows as tables; tables that aren't named are empty."""
    for name, schema in {"login_events": schemas.LOGIN_EVENTS, **schemas.TABLES}.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_expiry_sweep_releases_then_expires(spark, scratch):
    # Made-up clients at the end of February; the sweep runs on 1 March at noon.
    client = lambda ip, unblock=None, reset=None, blocked=True: (ip, day(27), unblock, reset, 3, blocked, f"rule {ip}" if blocked else None)
    march = lambda hour: dt.datetime(2026, 3, 1, hour)
    folder = tables_with(
        spark, scratch / "in",
        client_status=[client("10.0.0.1", march(9)), client("10.0.0.2", march(13)), client("10.0.0.3"), client("10.0.0.4"), client("10.0.0.5"),
                       client("10.0.0.6", reset=march(8), blocked=False), client("10.0.0.7", reset=march(20), blocked=False), client("10.0.0.8")],
        unblock_requests=[(1, march(10), " 10.0.0.3 ", None), (2, march(11), None, "SA"), (3, march(15), "10.0.0.8", None)],
        allowlist=[("10.0.0.5", None)],
        monitored_events=[(18456, True)],
        login_policy=[(5, "retention", 90)],
        login_events=[(1, march(10), 18456, "sa, wrong, [CLIENT: 10.0.0.4]"), (2, march(10), 18456, "bob, wrong, [CLIENT: 10.0.0.8]")],
        audit_history=[("10.0.0.1", 1, dt.datetime(2025, 11, 1), "Blocked", ""), ("10.0.0.1", 2, day(20), "Blocked", "")],
    )
    left = state.expiry_sweep(spark, folder, as_of="2026-03-01 12:00:00", out_dir=f"{scratch}/out")
    assert sorted(r["ip"] for r in left.collect()) == ["10.0.0.2", "10.0.0.7", "10.0.0.8"]
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}")
    assert sorted(r["ip"][-1] for r in read("removals").collect()) == list("13456")
    assert sorted(r["ip"][-1] for r in read("rule_removals").collect()) == list("1345")
    assert [(r["ip"], r["user_name"]) for r in read("failure_details").collect()] == [("10.0.0.8", "bob")]
    assert [r["log_seq"] for r in read("audit_log").collect()] == [2]
    assert read("client_state").count() == 3


def test_country_report_sums_blocks_and_failures(spark, scratch):
    # Made-up feed: one address of Peru is blocked twice, one of Chad fails once, one has no location.
    at = lambda d, minute: dt.datetime(2026, 3, d, 1, minute)
    times = [("10.0.0.1", at(2, 1)), ("10.0.0.1", at(2, 2)), ("10.0.0.1", at(2, 3)), ("10.0.0.1", at(4, 1)), ("10.0.0.1", at(4, 2)),
             ("10.0.0.1", at(4, 3)), ("10.0.0.2", at(2, 1)), ("10.0.0.3", at(2, 1))]
    body = "<ip><results><result><countrycode>{0}</countrycode><countryname>{0}</countryname></result></results></ip>"
    folder = tables_with(
        spark, scratch / "in", monitored_events=[(18456, True)],
        login_events=[(i, t, 18456, f"sa, wrong, [CLIENT: {ip}]") for i, (ip, t) in enumerate(times)],
        geo_responses=[(1, at(1, 1), "10.0.0.1", body.format("Peru")), (2, at(1, 1), "10.0.0.2", body.format("Chad"))],
    )
    got = [tuple(r) for r in replay.country_block_report(spark, folder).collect()]
    assert got == [("Peru", 2, 6), ("Chad", 0, 1)]


def test_a_purge_drops_expired_days_and_rewrites_only_the_boundary_day(spark, scratch):
    # Made-up log: four days and a row without a time.
    times = [day(1, 5), day(2, 5), day(3, 5), day(3, 12), day(3, 13), day(4, 5), None]
    log = spark.createDataFrame([(f"10.0.0.{i}", i, ts, "Blocked", "x") for i, ts in enumerate(times)], schemas.AUDIT_LOG)
    by_day_and_address(with_log_date(log)).option("path", f"{scratch}/days").saveAsTable("purged_log")
    files = {p: p.stat().st_mtime_ns for p in (scratch / "days").rglob("*.parquet")}
    for run in range(2):  # a second purge finds nothing to do
        purge(spark, "purged_log", day(3, 12), f"{scratch}/boundary-{run}")
        assert sorted(r["log_seq"] for r in spark.table("purged_log").collect()) == [3, 4, 5, 6]
    assert {p: p.stat().st_mtime_ns for p in (scratch / "days").rglob("*.parquet")} == files
    assert not (scratch / "boundary-1").exists()
    read = {f.split("/")[-2] for f in spark.table("purged_log").inputFiles()}
    assert read == {"boundary-0", "log_date=2026-02-04", "log_date=__HIVE_DEFAULT_PARTITION__"}


def test_a_lookup_by_address_skips_most_row_groups(spark, scratch):
    # Made-up log: 40,000 rows of 2,000 addresses in one day, in several row groups.
    log = spark.range(40_000).select(
        F.concat(F.lit("10.0."), F.col("id") % 20, F.lit("."), (F.col("id") / 20).cast("int") % 100).alias("ip"),
        F.col("id").alias("log_seq"), F.lit(day(1)).alias("ts"), F.lit(day(1).date()).alias("log_date"),
    )
    by_day_and_address(log).option("parquet.block.size", 20_000).parquet(f"{scratch}/log")
    groups = []
    for file in (scratch / "log").rglob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    assert len(groups) >= 4
    assert sum(g.min <= "10.0.7.7" <= g.max for g in groups) <= 2
    assert spark.read.parquet(f"{scratch}/log").where("ip = '10.0.7.7'").count() == 20


def test_user_requests_are_not_gathered_in_one_row(spark):
    # Made-up times, several within an hour and some equal to a failure's.
    draw = random.Random(5)
    at = lambda: day(draw.randint(1, 3), draw.randint(0, 23)) + dt.timedelta(minutes=draw.randint(0, 3) * 15)
    requests = [(at(), draw.choice("xyz")) for _ in range(60)]
    failures = [(f"a{i}", draw.choice("xyzw"), at()) for i in range(150)]
    releases = st.user_releases(
        spark.createDataFrame(requests, "ts timestamp, user_name string"),
        spark.createDataFrame(failures, "ip string, user_name string, ts timestamp"),
        lit_ts("2026-01-01 00:00:00"), lit_ts("2026-03-01 00:00:00"),
    )
    first = {ip: min((t for t, who in requests if who == user and t >= seen), default=None) for ip, user, seen in failures}
    assert {r["_key"]: r["_at"] for r in releases.collect()} == {ip: t for ip, t in first.items() if t is not None}
    assert "collect_set" not in releases._jdf.queryExecution().toString()


def test_only_failures_of_allowlisted_addresses_are_numbered(spark, data_root, monkeypatch):
    folder, given, number = str(data_root / "sf0.001"), [], episodes.ep.failure_episodes
    whole = episodes.failure_episodes(spark, folder).select("ip", "seq", "ts", F.col("running_count").alias("failures"))
    monkeypatch.setattr(episodes.ep, "failure_episodes", lambda rows, reset: given.append(rows) or number(rows, reset))
    found = episodes.ignored_clients(spark, folder).select("ip", "seq", "ts", "failures")
    cover = allowlist.allowlist_match(spark, folder).select("ip").distinct()
    assert not found.isEmpty() and found.exceptAll(whole).isEmpty()
    assert given[0].join(cover, "ip", "left_anti").isEmpty()
