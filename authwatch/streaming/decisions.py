"""Continuous block decisions: the replay's state machine on live streams.

Raw login records and unblock requests are read as streams and unioned; the
watermark trails the largest event time seen by ``delay``. Rows are grouped
by address into a stateful processor (``transformWithState``). Each access to the state is
a call from Python to Spark, so addresses share them: their hash puts them into ``BUCKETS``
groups, and the state of a group is read and written at once. Failures travel and wait as
packs, which are Arrow columns of many of them, so that an address that floods the log
costs its task little: only failures outside a block are visited one by one.

* arriving inputs are only appended to the group's list of pending ones, many to an entry;
* a timer fires once the watermark has passed the first of them, or the next
  deadline (counter reset, block end, allowlist activation). All that is due is then
  applied in (ts, kind, seq) order, so decisions do not depend on how the input is cut
  into batches, and a silent address is still released or reset;
* every audit row gets its per-address ``log_seq`` from a counter kept in
  the state, which with the checkpoint makes a restart resume without
  loss or duplicates.

The transition functions are the batch fold's, so the stream's final output
equals the batch replay of the same inputs up to the as-of time. Rows whose
time is already behind the watermark when they arrive are not applied but reported.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import islice
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from authwatch import schemas
from authwatch.config import BLOCKED, IGNORED, LOGIN_FAILURE, RULE_GROUP, UNBLOCK, ship_code
from authwatch.functions.text import norm_ip
from authwatch.functions.time import micros_of
from authwatch.operators import allowlist as al
from authwatch.operators import audit as au
from authwatch.operators.normalize import quarantine_reasons
from authwatch.operators.policy import Policy
from authwatch.operators.replay import (
    ACTIVATE,
    ALWAYS_US,
    FAILURE,
    RELEASE,
    _Client,
    _expire,
    _fail,
    _Out,
    _Params,
    _release,
)
from authwatch.streaming.jobs import latest_snapshot, read_stream, write_batch

CLIENT_FIELDS = ("mode", "count", "ep_t", "ep_seq", "last_t", "reset_at", "deadline", "blocks")
CLIENT_SCHEMA = (
    "ip string, mode int, count long, ep_t long, ep_seq long, last_t long, reset_at long, deadline long, "
    "allowed boolean, activate_at long, next long, blocks array<long>"
)
CLIENT_NAMES = [field.split()[0] for field in CLIENT_SCHEMA.split(", ")]
LATE = "Late"  # marks a row that came behind the watermark
# An input of a group is a request, or a pack of failures in ``pack``.
PACK = 3
INPUT_SCHEMA = "bucket long, ip string, t long, kind int, seq long, pack binary"
PENDING_SCHEMA = "ip array<string>, t array<long>, kind array<int>, seq array<long>, pack array<binary>"
ROWS_PER_ENTRY = 10_000
INPUTS = pa.schema([("bucket", pa.int64()), ("ip", pa.string()), ("t", pa.int64()), ("kind", pa.int32()), ("seq", pa.int64()), ("pack", pa.binary())])
PACKED_BYTES = 2**26  # a task packs this much of its input at a time
FAILURES = pa.schema([("ip", pa.string()), ("t", pa.int64()), ("seq", pa.int64()), ("message", pa.string())])
AUDIT = pa.schema([("ip", pa.string()), ("log_seq", pa.int64()), ("t", pa.int64()), ("action", pa.string()), ("description", pa.string())])
LATE_ROWS = pa.schema([("ip", pa.string()), ("t", pa.int64())])
AUDIT_SCHEMA = "ip string, log_seq long, t long, action string, description string"
ROWS_PER_PACK = 100_000  # at most, of audit rows
BUCKETS = 512  # groups of addresses; a stored stream keeps the number it began with
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def to_pack(rows: pa.Table) -> bytes:
    """Compressed columns; repeated texts are stored once."""
    for i, field in enumerate(rows.schema):
        if pa.types.is_string(field.type):
            rows = rows.set_column(i, field.name, rows.column(i).combine_chunks().dictionary_encode())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def of_pack(pack: bytes) -> pa.Table:
    """The columns of a pack, with texts as dictionaries."""
    return pa.ipc.open_stream(pack).read_all()


def pack_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the failures of each group; requests, which are few, pass as they are."""

    def packed() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        kinds = table.column("kind").to_numpy()
        asked = table.filter(pa.array(kinds != FAILURE)).drop_columns("message").to_pylist()
        table = table.filter(pa.array(kinds == FAILURE))
        buckets = table.column("bucket").to_numpy()
        order = np.argsort(buckets, kind="stable")
        table, buckets = table.select(FAILURES.names).take(pa.array(order)).combine_chunks(), buckets[order]
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        rows = [
            {"bucket": int(buckets[i]), "kind": PACK, "pack": to_pack(table.slice(i, j - i))}
            for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(buckets)])
        ]
        yield pa.RecordBatch.from_pylist(asked + rows, schema=INPUTS)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACKED_BYTES:
            yield from packed()
            held, size = [], 0
    if held:
        yield from packed()


def unpack_audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch.column(0):
            yield from of_pack(pack.as_py()).cast(AUDIT).to_batches()


def audit_packs(rows: pa.Table) -> Iterator[Row]:
    for i in range(0, rows.num_rows, ROWS_PER_PACK):
        yield Row(pack=to_pack(rows.slice(i, ROWS_PER_PACK)))


def describe(action: str, ip: str, n: int) -> str:
    """Audit text of a decision; the same wording as the batch replay."""
    logins = f"{n} failed login" + ("" if n == 1 else "s")
    if action == BLOCKED:
        return f"Client {ip} blocked after {logins}."
    if action == IGNORED:
        return f"Client {ip} is allowlisted; {logins} ignored."
    if action == UNBLOCK:
        return f"Client {ip} unblocked."
    return f"Failure counter reset for client {ip}."


def allowlist_config(allowlist: DataFrame, cidr_requests: DataFrame) -> tuple[set[str], list[tuple[int, int | None]]]:
    """Exact entries, and where coverage by ranges changes: settings that operators type in.

    The second part has sorted ``(number, since)``: from this address number on, up to the next one,
    addresses are covered since then (``ALWAYS_US``: always; None: not at all).
    """
    exact = {r["ip"] for r in allowlist.select(norm_ip(F.col("ip")).alias("ip")).distinct().collect()}
    since = F.coalesce(F.unix_micros("added_at"), F.lit(ALWAYS_US)).alias("since")
    ranges = al.allowlist_ranges(cidr_requests).select("lo", "hi", since).collect()
    edges = defaultdict(list)
    for lo, hi, at in ranges:
        edges[lo].append((at, 1))
        edges[hi + 1].append((at, -1))
    open_, borders = Counter(), []
    for number in sorted(edges):
        for at, step in edges[number]:
            open_[at] += step
        open_ = +open_
        borders.append((number, min(open_, default=None)))
    return exact, borders


def decision_inputs(raw: DataFrame, requests: DataFrame, monitored: DataFrame, filters: DataFrame, delay: str) -> DataFrame:
    """One watermarked stream of accepted failures and address requests.

    The watermark is set on the union of the raw feeds, so every raw row,
    accepted or not, advances it.
    """
    raw_rows = raw.select(
        "seq", "ts", "event_code", "payload", F.lit(FAILURE).alias("kind"), F.lit(None).cast("string").alias("_req_ip")
    )
    req_rows = requests.select(
        "seq",
        "ts",
        F.lit(None).cast("int").alias("event_code"),
        F.lit(None).cast("string").alias("payload"),
        F.lit(RELEASE).alias("kind"),
        norm_ip(F.col("ip")).alias("_req_ip"),
    )
    both = raw_rows.unionByName(req_rows).withWatermark("ts", delay)
    tagged = quarantine_reasons(both, monitored, filters)
    keep = ((F.col("kind") == FAILURE) & F.col("reason").isNull()) | (
        (F.col("kind") == RELEASE) & F.col("_req_ip").isNotNull() & (F.col("_req_ip") != "")
    )
    return tagged.filter(keep).select(
        F.when(F.col("kind") == FAILURE, F.col("ip")).otherwise(F.col("_req_ip")).alias("ip"),
        # A plain number: Spark would drop late rows by the time column itself, unseen.
        F.unix_micros("ts").alias("t"),
        "kind",
        "seq",
        F.coalesce(F.col("message"), F.lit("")).alias("message"),
    )


def next_due(st: dict) -> int | None:
    """The first time at which a client changes without an input."""
    deadline = st["reset_at"] if st["mode"] == 1 else st["deadline"] if st["mode"] == 2 else None
    return min((t for t in (st["activate_at"], deadline) if t is not None), default=None)


class BlockDecisions(StatefulProcessor):
    """The state machine of each address of a group, driven by event-time timers."""

    def __init__(self, policy: Policy, as_of_us: int, exact: set[str], borders: list[tuple[int, int | None]]):
        self.params, self.as_of = _Params.of(policy), as_of_us
        self.exact, self.numbers, self.since = exact, [n for n, _ in borders], [at for _, at in borders]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.clients = handle.getValueState("clients", f"clients array<struct<{CLIENT_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")
        self.timer = handle.getValueState("timer", "timer long")
        self.pending = handle.getListState("pending", PENDING_SCHEMA)

    def covered_since(self, ip: str) -> int | None:
        """When the allowlist begins to cover an address; None if it never does."""
        if ip in self.exact:
            return ALWAYS_US
        parts = ip.split(".")
        if len(parts) != 4 or not all(p.isascii() and p.isdigit() and int(p) <= 255 for p in parts):
            return None
        number = (int(parts[0]) << 24) | (int(parts[1]) << 16) | (int(parts[2]) << 8) | int(parts[3])
        at = bisect_right(self.numbers, number) - 1
        return self.since[at] if at >= 0 else None

    def new_client(self, ip: str) -> dict:
        since = self.covered_since(ip)
        new = dict.fromkeys(CLIENT_NAMES) | {"ip": ip, "mode": 0, "count": 0, "next": 1, "blocks": []}
        return new | {"allowed": since == ALWAYS_US, "activate_at": None if since == ALWAYS_US else since}

    def schedule(self, due: int | None, timer: int | None) -> None:
        """Replace the group's ``timer`` by one for the time at which something is ``due``, if that is before the end."""
        new = None if due is None or due > self.as_of else due // 1000 + 1
        if new == timer:
            return
        if timer is not None:
            self.handle.deleteTimer(timer)
        if new is not None:
            self.handle.registerTimer(new)
        self.timer.update((new,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        late, first, watermark = [], None, timerValues.getCurrentWatermarkInMs() * 1000
        given = (row[1:] for row in rows)
        while part := list(islice(given, ROWS_PER_ENTRY)):
            new = []
            for ip, t, kind, seq, pack in part:
                if kind == PACK:
                    failures = of_pack(pack)
                    times = failures.column("t").to_numpy()
                    late.append(failures.filter(pa.array(times < watermark)).select(["ip", "t"]).cast(LATE_ROWS))
                    fit = (times >= watermark) & (times <= self.as_of)
                    if fit.any():
                        pack = pack if fit.all() else to_pack(failures.filter(pa.array(fit)))
                        new.append((None, int(times[fit].min()), PACK, None, pack))
                elif t < watermark:
                    late.append(pa.Table.from_pydict({"ip": [ip], "t": [t]}, LATE_ROWS))
                elif t <= self.as_of:
                    new.append((ip, t, kind, seq, pack))
            if new:
                columns = tuple(map(list, zip(*new)))
                self.pending.appendValue(columns)
                first = min(columns[1]) if first is None else min(first, *columns[1])
        if first is not None:
            (timer,) = self.timer.get() or (None,)
            if timer is None or first // 1000 + 1 < timer:
                self.schedule(first, timer)
        if late and (behind := pa.concat_tables(late)).num_rows:
            none = pa.nulls(behind.num_rows)
            actions = pa.repeat(LATE, behind.num_rows)
            yield from audit_packs(pa.table([behind["ip"], none, behind["t"], actions, none], AUDIT.names).cast(AUDIT))

    def take(self, horizon: int) -> tuple[pa.Table, dict[str, list[tuple]], int | None]:
        """Remove the pending inputs before ``horizon``: failures by address and time, and requests by address.

        Also returns the time of the first input left.
        """
        ready, asked, left, packs = [], defaultdict(list), [], []
        for ip, t, kind, seq, pack in (r for columns in self.pending.get() for r in zip(*columns)):
            if t >= horizon:
                left.append((ip, t, kind, seq, pack))
            elif kind == PACK:
                failures = of_pack(pack)
                due = failures.column("t").to_numpy() < horizon
                ready.append(failures.filter(pa.array(due)))
                if not due.all():
                    packs.append(failures.filter(pa.array(~due)))
            else:
                asked[ip].append((t, kind, seq))
        if packs:
            rest = pa.concat_tables(packs).unify_dictionaries()
            left.append((None, int(rest.column("t").to_numpy().min()), PACK, None, to_pack(rest.cast(FAILURES))))
        if ready or asked:
            self.pending.clear()
            for i in range(0, len(left), ROWS_PER_ENTRY):
                self.pending.appendValue(tuple(map(list, zip(*left[i : i + ROWS_PER_ENTRY]))))
        failures = pa.concat_tables(ready).unify_dictionaries().combine_chunks() if ready else FAILURES.empty_table()
        return failures, asked, min((r[1] for r in left), default=None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        horizon = min(watermark, self.as_of + 1)
        failures, asked, waiting = self.take(horizon)
        (stored,) = self.clients.get() or ([],)
        clients = {st["ip"]: st for st in (dict(zip(CLIENT_NAMES, row, strict=True)) for row in stored)}

        runs, n = {}, failures.num_rows
        if n:
            ips = failures.column("ip").chunk(0)
            codes, t, seq = ips.indices.to_numpy(), failures.column("t").to_numpy(), failures.column("seq").to_numpy()
            order = np.lexsort((seq, t, codes))
            failures, codes, t, seq = failures.take(pa.array(order)), codes[order], t[order], seq[order]
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            names = ips.dictionary.take(pa.array(codes[starts])).to_pylist()
            runs = dict(zip(names, zip(starts.tolist(), [*starts[1:].tolist(), n])))
        else:
            t = seq = np.empty(0, np.int64)

        # Decisions stand among the failures: each has the number of failures before it.
        out, places, bases = _Out(), [], []
        due = [] if waiting is None else [waiting]
        for ip in [*runs, *(asked.keys() - runs.keys()), *(clients.keys() - runs.keys() - asked.keys())]:
            st = clients.get(ip)
            if st is None:
                st = clients[ip] = self.new_client(ip)
            at = next_due(st)
            if ip in runs or ip in asked or (at is not None and at < horizon):
                start, end = runs.get(ip, (n, n))
                before = len(places)
                base = st["next"] - start - before
                self.apply(st, t, seq, start, end, asked.get(ip, []), horizon, min(watermark, self.as_of), out, places)
                bases += [base] * (len(places) - before)
                if ip in runs:
                    runs[ip] = (base, end - start)
                st["next"] += end - start + len(places) - before
                at = next_due(st)
            if at is not None:
                due.append(at)
        self.clients.update(([tuple(st.values()) for st in clients.values()],))
        self.timer.update((None,))  # it has fired
        self.schedule(min(due, default=None), None)

        if n:
            each = np.repeat(*np.array(list(runs.values()), np.int64).T) + np.arange(n)
            each += np.searchsorted(np.array(places, np.int64), np.arange(n), side="right")
            columns = [failures["ip"], pa.array(each), failures["t"], pa.repeat(LOGIN_FAILURE, n), failures["message"]]
            yield from audit_packs(pa.table(columns, AUDIT.names))
        if places:
            ips, actions = out.cols["ip"], out.cols["action"]
            numbers = np.array(bases, np.int64) + np.array(places, np.int64) + np.arange(len(places))
            texts = list(map(describe, actions, ips, out.cols["n"]))
            yield from audit_packs(pa.table([pa.array(c) for c in (ips, numbers, out.cols["t"], actions, texts)], AUDIT.names))

    def apply(
        self, st: dict, t: np.ndarray, seq: np.ndarray, i: int, end: int, asked: list[tuple], horizon: int, until: int,
        out: _Out, places: list[int],
    ) -> None:
        """Take a client through its failures from ``i`` to ``end``, its requests and its deadlines before ``horizon``.

        Adds its decisions to ``out``, and to ``places`` the index of the failure that each one precedes.
        """
        if st["activate_at"] is not None and st["activate_at"] < horizon:
            asked = [*asked, (st["activate_at"], ACTIVATE, 0)]
            st["activate_at"] = None
        ip, c, kinds = st["ip"], _Client(), out.cols["k_c"]
        for name in CLIENT_FIELDS:
            setattr(c, name, st[name])

        def place(i: int) -> None:
            """A decision taken at a failure follows it; a deadline passed before it."""
            for k in range(len(places), len(kinds)):
                places.append(i + (kinds[k] == FAILURE))

        for at, kind, _ in [*sorted(asked, key=lambda r: r[:2]), (None, None, None)]:
            stop = end if at is None else i + int(np.searchsorted(t[i:end], at, side="left" if kind == ACTIVATE else "right"))
            while i < stop:
                if c.mode == 2 and (c.deadline is None or t[i] <= c.deadline):
                    free = stop if c.deadline is None else i + int(np.searchsorted(t[i:stop], c.deadline, side="right"))
                    c.count, c.last_t, i = c.count + free - i, int(t[free - 1]), free
                    continue
                _fail(out, 0, ip, c, self.params, int(t[i]), int(seq[i]), 0, False, st["allowed"])
                place(i)
                i += 1
            if at is not None:
                _release(out, 0, ip, c, at)
                st["allowed"] = st["allowed"] or kind == ACTIVATE
            else:
                _expire(out, 0, ip, c, until)
            place(i)
        st |= {name: getattr(c, name) for name in CLIENT_FIELDS}

    def close(self) -> None:
        pass


def decisions(
    inputs: DataFrame, policy: Policy, as_of: str, exact: set[str], borders: list[tuple[int, int | None]]
) -> DataFrame:
    """Audit rows of the state machine over a watermarked input stream."""
    ship_code()
    inputs.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    processor = BlockDecisions(policy, micros_of(as_of), exact, borders)
    bucket = F.pmod(F.xxhash64("ip"), F.lit(BUCKETS)).alias("bucket")
    rows = inputs.select(bucket, "ip", "t", "kind", "seq", "message").mapInArrow(pack_failures, INPUT_SCHEMA)
    found = rows.groupBy("bucket").transformWithState(processor, "pack binary", "append", "eventTime")
    return found.mapInArrow(unpack_audit, AUDIT_SCHEMA).select(
        "ip", "log_seq", F.timestamp_micros("t").alias("ts"), "action", "description"
    )


def start_decisions(
    spark: SparkSession,
    events_dir: str,
    requests_dir: str,
    monitored: DataFrame,
    filters: DataFrame,
    allowlist: DataFrame,
    cidr_requests: DataFrame,
    policy: Policy,
    as_of: str,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "2 days",
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Run the decision stream; write audit rows, rule changes, late rows and client statistics per batch.

    ``client_stats`` gets a snapshot per micro-batch: the one before plus the
    batch's rows. A batch repeated after a restart adds nothing.
    """
    raw = read_stream(spark, events_dir, schemas.LOGIN_EVENTS, files_per_batch)
    raw = raw.filter(F.col("seq").isNotNull() & F.col("ts").isNotNull() & F.col("event_code").isNotNull())
    requests = read_stream(spark, requests_dir, schemas.UNBLOCK_REQUESTS, files_per_batch)
    requests = requests.filter(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    exact, borders = allowlist_config(allowlist, cidr_requests)
    rows = decisions(decision_inputs(raw, requests, monitored, filters, delay), policy, as_of, exact, borders)
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        emitted = batch.persist()
        write_batch(emitted.filter(F.col("action") == LATE).select("ip", "ts"), f"{out}/late_rows", batch_id)
        batch = emitted.filter(F.col("action") != LATE)
        write_batch(batch, f"{out}/audit", batch_id)
        rules = batch.filter(F.col("action").isin(BLOCKED, UNBLOCK)).select(
            "ts",
            F.when(F.col("action") == BLOCKED, "add").otherwise("remove").alias("op"),
            "ip",
            F.lit(RULE_GROUP).alias("rule_group"),
            F.concat(F.lit(RULE_GROUP + " - "), F.col("ip")).alias("rule_name"),
        )
        write_batch(rules, f"{out}/rules", batch_id)
        before = latest_snapshot(batch.sparkSession, f"{out}/client_stats", batch_id)
        stats = au.stat_counts(batch) if before is None else au.refresh_stats(before, batch, batch.limit(0))
        write_batch(stats, f"{out}/client_stats", batch_id)
        emitted.unpersist()

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
