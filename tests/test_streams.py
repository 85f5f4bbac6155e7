"""Streams over small made-up files: late input and repeated batches."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from authwatch import schemas
from authwatch.functions.time import micros_of
from authwatch.operators.policy import Policy
from authwatch.operators.replay import ALWAYS_US
from authwatch.streaming import decisions


def response(seq: int, day: int, city: str) -> tuple:
    body = f"<ip><results><result><city>{city}</city></result></results></ip>"
    return {"seq": seq, "ts": dt.datetime(2026, 3, day), "ip": "10.0.0.1", "body": body}


def test_allowlist_borders(spark):
    # Overlapping made-up ranges, of which the inner one has always been there.
    at = dt.datetime(2026, 3, 5)
    requests = [(1, at, "10.0.0.0", 24, None), (2, None, "10.0.0.64", 26, None), (3, dt.datetime(2026, 3, 2), "10.0.0.255", 32, None)]
    exact, borders = decisions.allowlist_config(
        spark.createDataFrame([(" 2001:DB8::1 ", None)], schemas.TABLES["allowlist"]),
        spark.createDataFrame(requests, schemas.TABLES["cidr_requests"]),
    )
    since = decisions.BlockDecisions(Policy(), 0, exact, borders).covered_since
    day = lambda n: micros_of(dt.datetime(2026, 3, n))
    found = {ip: since(ip) for ip in ("9.255.255.255", "10.0.0.1", "10.0.0.64", "10.0.0.127", "10.0.0.128", "10.0.0.255", "10.0.1.0", "2001:db8::1", "x")}
    assert list(found.values()) == [None, day(5), ALWAYS_US, ALWAYS_US, day(5), day(2), None, ALWAYS_US, None]


class CountedState:
    """One made-up state variable, or the handle that gives them out, counting its calls."""

    def __init__(self, calls=None):
        self.calls, self.values = [] if calls is None else calls, []

    def __getattr__(self, name):
        def call(*args):
            if name.endswith("State"):
                return CountedState(self.calls)
            self.calls.append(name)
            if name == "appendValue":
                self.values.append(args[0])
            return [] if name == "get" else None
        return call


def test_addresses_share_the_accesses_to_the_state(spark):
    # Made-up failures: three of each of 100 addresses, all of one group.
    at = micros_of(dt.datetime(2026, 3, 5))
    rows = [(7, f"10.0.0.{i}", at + i + n, decisions.FAILURE, n, "m") for i in range(100) for n in range(3)]
    handle = CountedState()
    processor = decisions.BlockDecisions(Policy(), micros_of(dt.datetime(2026, 3, 30)), set(), [])
    processor.init(handle)
    clock = type("Clock", (), {"getCurrentWatermarkInMs": lambda self: 0})()
    assert list(processor.handleInputRows((7,), iter(rows), clock)) == []
    assert len(handle.calls) < 10 and len(processor.pending.values[0][0]) == 300


class KeptState:
    """A made-up state handle and variable that keeps its values in memory."""

    def __init__(self):
        self.values = []
        self.getValueState = self.getListState = lambda *args: KeptState()
        self.registerTimer = self.deleteTimer = lambda at: None

    def get(self):
        return self.values or None

    def update(self, value):
        self.values = value

    def appendValue(self, value):
        self.values.append(value)

    def clear(self):
        self.values = []


def test_failures_within_a_block_are_not_visited_one_by_one(spark, monkeypatch):
    # Made-up flood: an address fails once a second for hours, another one once.
    start, n = micros_of(dt.datetime(2026, 3, 5)), 20_000
    columns = {"bucket": [7] * (n + 1), "ip": ["10.0.0.1"] * n + ["10.0.0.2"], "t": [start + i * 1_000_000 for i in range(n)] + [start],
               "kind": [decisions.FAILURE] * (n + 1), "seq": [*range(n + 1)], "message": ["m"] * (n + 1)}
    given = pa.RecordBatch.from_pydict(columns, pa.schema([(k, v) for k, v in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()))]))
    packs = [tuple(row.values()) for batch in decisions.pack_failures(iter([given])) for row in batch.to_pylist()]
    assert len(packs) == 1

    visits, fail = [], decisions._fail
    monkeypatch.setattr(decisions, "_fail", lambda *args: (visits.append(1), fail(*args)))
    processor = decisions.BlockDecisions(Policy(), micros_of(dt.datetime(2026, 3, 30)), set(), [])
    processor.init(KeptState())
    clock = lambda day: type("Clock", (), {"getCurrentWatermarkInMs": lambda self: micros_of(dt.datetime(2026, 3, day)) // 1000})()
    assert list(processor.handleInputRows((7,), iter(packs), clock(1))) == []
    found = [r for row in processor.handleExpiredTimer((7,), clock(20), None) for r in decisions.of_pack(row.pack).to_pylist()]
    assert len(visits) == 4
    flood = sorted((r["log_seq"], r["action"]) for r in found if r["ip"] == "10.0.0.1")
    assert [number for number, _ in flood] == [*range(1, n + 3)]
    assert [r for r in flood if r[1] != "Login Failure"] == [(4, "Blocked"), (n + 2, "Unblock")]
    assert [r["action"] for r in sorted(found, key=lambda r: r["log_seq"]) if r["ip"] == "10.0.0.2"] == ["Login Failure", "Reset Counter"]
