"""Replay of failures and releases through the per-address block state machine.

Each address is *absent*, *counting* or *blocked*:

* A failure from an absent address starts a count of 1; every failure adds 1
  and, unless blocked, moves the counter deadline to ``ts + reset_minutes``.
* When a counting address reaches its threshold it is blocked until
  ``ts + block_hours + penalty_hours * (its blocks within the retention
  days)``, or forever when ``block_hours`` is off. An allowlisted address is
  never blocked; each failure at or over the threshold logs 'Ignored'.
* Before every input and once at ``as_of`` deadlines are checked strictly:
  an overdue counter logs 'Reset Counter' and an overdue block 'Unblock',
  stamped at the deadline; the address becomes absent.
* An unblock request, or an allowlist entry taking effect, moves a blocked
  address's deadline to that time. A request by user name does so only for an
  address whose current episode used that name.

A replay may carry on from a stored client state and log (``carried_inputs``).

Inputs are ordered per address by ``ts``, then allowlist activations,
failures and requests, then ``seq``.

Execution: the narrow inputs (microsecond time, kind, seq, risk flag) are first
packed and sorted by address and minute, which spreads a flooding address over
many tasks. The packs, one row per active minute, are then hash-partitioned by
address and sorted, and a ``mapInArrow`` fold walks each partition once. State is
carried across Arrow batches and holds one address at a time, so memory does not
grow with an address's history; the sort spills. While an address is blocked, the
fold jumps over whole packs with a binary search instead of visiting their failures,
so a flooding address costs about ``threshold`` Python steps per block. Only
decisions and final states leave Python; the bulk 'Login Failure' rows are a
projection of the failures, and log numbering is a bucketed ranking
(``number_audit_rows``) that spreads a hot address over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import BLOCKED, IGNORED, LOGIN_FAILURE, RESET_COUNTER, RULE_GROUP, UNBLOCK, ship_code
from authwatch.functions.text import norm_ip, plural
from authwatch.functions.time import lit_ts, micros_of
from authwatch.operators.policy import Policy

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
ALWAYS_US = -(2**62)

NEVER_US = 2**62

# Input kinds, in their order at equal time.
PAST_BLOCK, HELD, ACTIVATE, FAILURE, RELEASE = -2, -1, 0, 1, 2
# Ordering class of expiry rows: after every input with the same time.
EXPIRY_CLASS = 3

# ``until`` is the deadline of a stored client, and for a request by user name the last
# time that the address used the name; NULL if there is no such limit. A stored client has its
# failures in ``seq`` and whether it is blocked in ``risky``.
STREAM_SCHEMA = "ip string, t long, kind int, seq long, risky boolean, until long"

FOLD_FIELDS = [
    ("scenario", pa.int32()),
    ("rec", pa.string()),
    ("ip", pa.string()),
    ("action", pa.string()),
    ("t", pa.int64()),
    ("n", pa.int64()),
    ("k_c", pa.int32()),
    ("k_s", pa.int64()),
    ("k_d", pa.int64()),
    ("last_t", pa.int64()),
    ("reset_t", pa.int64()),
    ("unblock_t", pa.int64()),
    ("failures", pa.int64()),
    ("blocked", pa.bool_()),
    ("ep_t", pa.int64()),
    ("ep_seq", pa.int64()),
]
FOLD_ARROW_SCHEMA = pa.schema(FOLD_FIELDS)
FOLD_SCHEMA = (
    "scenario int, rec string, ip string, action string, t long, n long, k_c int, k_s long, k_d long, "
    "last_t long, reset_t long, unblock_t long, failures long, blocked boolean, ep_t long, ep_seq long"
)


@dataclass(frozen=True)
class _Params:
    reset_us: int
    threshold: int
    block_us: int | None
    penalty_us: int
    retention_us: int | None

    @staticmethod
    def of(p: Policy) -> _Params:
        return _Params(
            reset_us=p.reset_minutes * MINUTE_US,
            threshold=p.threshold,
            block_us=None if p.block_hours is None else p.block_hours * HOUR_US,
            penalty_us=p.penalty_hours * HOUR_US,
            retention_us=None if p.retention_days is None else p.retention_days * DAY_US,
        )


class _Client:
    __slots__ = ("mode", "count", "ep_t", "ep_seq", "last_t", "reset_at", "deadline", "blocks", "undated")

    def __init__(self):
        self.mode = 0  # 0 absent, 1 counting, 2 blocked
        self.count = 0
        self.ep_t = self.ep_seq = self.last_t = self.reset_at = self.deadline = None
        self.blocks: list[int] = []
        self.undated = 0  # stored blocks without a time, which never fall out of the retention


class _Out:
    def __init__(self):
        self.cols = {name: [] for name, _ in FOLD_FIELDS}

    def decision(self, sc, ip, action, t, n, k_c, k_s, k_d):
        c = self.cols
        for name, value in (
            ("scenario", sc), ("rec", "D"), ("ip", ip), ("action", action), ("t", t), ("n", n),
            ("k_c", k_c), ("k_s", k_s), ("k_d", k_d), ("last_t", None), ("reset_t", None),
            ("unblock_t", None), ("failures", None), ("blocked", None), ("ep_t", None), ("ep_seq", None),
        ):
            c[name].append(value)

    def state(self, sc, ip, cl: _Client):
        c = self.cols
        blocked = cl.mode == 2
        for name, value in (
            ("scenario", sc), ("rec", "S"), ("ip", ip), ("action", None), ("t", None), ("n", None),
            ("k_c", None), ("k_s", None), ("k_d", None), ("last_t", cl.last_t),
            ("reset_t", None if blocked else cl.reset_at), ("unblock_t", cl.deadline if blocked else None),
            ("failures", cl.count), ("blocked", blocked), ("ep_t", cl.ep_t), ("ep_seq", cl.ep_seq),
        ):
            c[name].append(value)

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=FOLD_ARROW_SCHEMA)
        self.cols = {name: [] for name, _ in FOLD_FIELDS}
        return batch


def _expire(out: _Out, sc: int, ip: str, c: _Client, t: int) -> None:
    if c.mode == 1 and c.reset_at is not None and c.reset_at < t:
        out.decision(sc, ip, RESET_COUNTER, c.reset_at, c.count, EXPIRY_CLASS, 0, 0)
        c.mode = 0
    elif c.mode == 2 and c.deadline is not None and c.deadline < t:
        out.decision(sc, ip, UNBLOCK, c.deadline, c.count, EXPIRY_CLASS, 0, 0)
        c.mode = 0


def _fail(out, sc, ip, c: _Client, p: _Params, t, seq, dup, risky, allowed) -> None:
    _expire(out, sc, ip, c, t)
    if c.mode == 0:
        c.mode, c.count, c.ep_t, c.ep_seq = 1, 0, t, seq
    c.count += 1
    c.last_t = t
    if c.mode != 1:
        return
    c.reset_at = t + p.reset_us
    if c.count < (1 if risky else p.threshold):
        return
    if allowed:
        out.decision(sc, ip, IGNORED, t, c.count, FAILURE, seq, 2 * dup + 1)
        return
    blocks = c.blocks
    if p.retention_us is not None:
        cutoff = t - p.retention_us
        drop = 0
        while drop < len(blocks) and blocks[drop] < cutoff:
            drop += 1
        if drop:
            del blocks[:drop]
    c.deadline = None if p.block_us is None else t + p.block_us + (len(blocks) + c.undated) * p.penalty_us
    blocks.append(t)
    c.mode, c.reset_at = 2, None
    out.decision(sc, ip, BLOCKED, t, c.count, FAILURE, seq, 2 * dup + 1)


def _release(out, sc, ip, c: _Client, t, used=NEVER_US) -> None:
    """Release a blocked client, if its episode began no later than ``used``."""
    _expire(out, sc, ip, c, t)
    if c.mode == 2 and c.ep_t <= used:
        c.deadline = t if c.deadline is None else min(c.deadline, t)


def _hold(c: _Client, t, failures, blocked, until) -> None:
    """Carry on a stored client: blocked or counting until a deadline, if it has one."""
    until = None if until == NEVER_US else until
    c.mode, c.count, c.ep_t, c.ep_seq = 2 if blocked else 1, failures, t, 0
    c.deadline, c.reset_at = (until, None) if blocked else (None, until)


def fold_batches(
    batches: Iterator[pa.RecordBatch], params: Sequence[_Params], as_of: int
) -> Iterator[pa.RecordBatch]:
    """Walk one partition of packs sorted by (ip, minute); yield decisions and states."""
    out = _Out()
    ip_cur = None
    clients: list[_Client] = []
    allowed = False
    prev_key = None
    dup = 0

    def finish():
        for sc, c in enumerate(clients):
            _expire(out, sc, ip_cur, c, as_of)
            if c.mode != 0:
                out.state(sc, ip_cur, c)

    for batch in batches:
        if batch.num_rows == 0:
            continue
        packs = batch.column("inputs")
        inputs = packs.flatten()
        ts, kinds, seqs, until = (
            inputs.field(name).fill_null(NEVER_US if name == "until" else 0).to_numpy(zero_copy_only=False)
            for name in ("t", "kind", "seq", "until")
        )
        risky = inputs.field("risky").fill_null(False)
        ips = batch.column("ip").to_pylist()
        ends = np.cumsum(packs.value_lengths().to_numpy())
        last = [k for k in range(len(ips)) if k + 1 == len(ips) or ips[k + 1] != ips[k]]
        other = np.flatnonzero(kinds != FAILURE)
        i = 0
        for k in last:
            ip, seg_end = ips[k], int(ends[k])
            if ip != ip_cur:
                if ip_cur is not None:
                    finish()
                ip_cur, clients, allowed, prev_key, dup = ip, [_Client() for _ in params], False, None, 0
            while i < seg_end:
                t, kind, seq = int(ts[i]), int(kinds[i]), int(seqs[i])
                if kind == FAILURE:
                    if all(c.mode == 2 for c in clients):
                        limit = min((c.deadline for c in clients if c.deadline is not None), default=None)
                        j = seg_end
                        n = int(np.searchsorted(other, i))
                        if n < len(other):
                            j = min(j, int(other[n]))
                        if limit is not None:
                            j = min(j, i + int(np.searchsorted(ts[i:seg_end], limit, side="right")))
                        if j - i > 1:
                            for c in clients:
                                c.count += j - i
                                c.last_t = int(ts[j - 1])
                            key = (int(ts[j - 1]), int(seqs[j - 1]))
                            run = 1
                            while j - 1 - run >= i and (ts[j - 1 - run], seqs[j - 1 - run]) == key:
                                run += 1
                            dup = run - 1 + (dup + 1 if prev_key == key and run == j - i else 0)
                            prev_key = key
                            i = j
                            continue
                    key = (t, seq)
                    dup = dup + 1 if key == prev_key else 0
                    prev_key = key
                    for sc, c in enumerate(clients):
                        _fail(out, sc, ip, c, params[sc], t, seq, dup, risky[i].as_py(), allowed)
                elif kind == PAST_BLOCK:
                    for c in clients:
                        if t == ALWAYS_US:
                            c.undated += 1
                        else:
                            c.blocks.append(t)
                elif kind == HELD:
                    for c in clients:
                        _hold(c, t, seq, risky[i].as_py(), int(until[i]))
                else:
                    prev_key = None
                    for sc, c in enumerate(clients):
                        _release(out, sc, ip, c, t, int(until[i]))
                    if kind == ACTIVATE:
                        allowed = True
                i += 1
        yield out.flush()
    if ip_cur is not None:
        finish()
    yield out.flush()


def packed(stream: DataFrame) -> DataFrame:
    """One row per address and active minute, with the minute's inputs in order."""
    inputs = F.array_sort(F.collect_list(F.struct("t", "kind", "seq", "risky", "until")))
    return stream.groupBy("ip", F.floor(F.col("t") / F.lit(MINUTE_US)).alias("minute")).agg(inputs.alias("inputs"))


def fold(stream: DataFrame, policies: Sequence[Policy], as_of_us: int) -> DataFrame:
    """Run the state machine for each policy over ``stream`` (``STREAM_SCHEMA``)."""
    params = [_Params.of(p) for p in policies]
    ship_code()

    def run(batches):
        return fold_batches(batches, params, as_of_us)

    ordered = packed(stream).repartition("ip").sortWithinPartitions("ip", "minute")
    return ordered.mapInArrow(run, FOLD_SCHEMA)


def micros(col: Column) -> Column:
    return F.unix_micros(col)


def ts_of(col: Column) -> Column:
    return F.timestamp_micros(col)


def replay_stream(
    failures: DataFrame,
    requests: DataFrame | None,
    coverage: DataFrame | None,
    as_of: str,
    risky: Column | None = None,
    start: str | None = None,
) -> DataFrame:
    """Narrow input of the fold.

    ``failures`` are accepted failures; ``requests`` are unblock requests
    (only those naming an address apply); ``coverage`` is the allowlist
    coverage per address (``always``, ``covered_from``). Inputs after
    ``as_of`` are ignored. What the allowlist covers at ``start`` takes effect then.
    """
    limit = lit_ts(as_of)
    rows = failures.filter(F.col("ts") <= limit).select(
        "ip",
        micros(F.col("ts")).alias("t"),
        F.lit(FAILURE).alias("kind"),
        "seq",
        (risky if risky is not None else F.lit(False)).alias("risky"),
        F.lit(None).cast("long").alias("until"),
    )
    if requests is not None:
        named = requests.filter(F.col("ip").isNotNull() & (norm_ip(F.col("ip")) != "") & (F.col("ts") <= limit))
        rows = rows.unionByName(
            named.select(
                norm_ip(F.col("ip")).alias("ip"),
                micros(F.col("ts")).alias("t"),
                F.lit(RELEASE).alias("kind"),
                "seq",
                F.lit(False).alias("risky"),
            ),
            allowMissingColumns=True,
        )
    if coverage is not None:
        active = coverage.filter(F.col("always") | (F.col("covered_from") <= limit))
        since = F.when(F.col("always"), F.lit(ALWAYS_US)).otherwise(micros(F.col("covered_from")))
        rows = rows.unionByName(
            active.select(
                "ip",
                (since if start is None else F.greatest(since, F.lit(micros_of(start)))).alias("t"),
                F.lit(ACTIVATE).alias("kind"),
                F.lit(0).cast("long").alias("seq"),
                F.lit(False).alias("risky"),
            ),
            allowMissingColumns=True,
        )
    return rows


def carried_inputs(state: DataFrame, blocks: DataFrame, start: str) -> DataFrame:
    """Inputs that let a replay carry on from a client state and the blocks logged before ``start``.

    Clients that are blocked or have a rule count as blocked until ``unblock_at``, others as
    counting until ``reset_at``. Of clients whose addresses agree but for case and white
    space, the smallest text counts. ``blocks`` has the ``ip`` and ``ts`` of 'Blocked' rows.
    """
    blocked = F.coalesce(F.col("blocked"), F.lit(False)) | F.col("rule_name").isNotNull()
    held = state.select(
        norm_ip(F.col("ip")).alias("key"),
        F.struct(
            "ip", F.coalesce("failures", F.lit(0)).cast("long").alias("seq"), blocked.alias("risky"),
            F.when(blocked, micros(F.col("unblock_at"))).otherwise(micros(F.col("reset_at"))).alias("until"),
        ).alias("client"),
    )
    held = held.groupBy("key").agg(F.min_by("client", "client.ip").alias("client"))
    held = held.select(
        F.col("key").alias("ip"), F.lit(micros_of(start)).alias("t"), F.lit(HELD).alias("kind"),
        "client.seq", "client.risky", "client.until",
    )
    past = blocks.select(
        norm_ip(F.col("ip")).alias("ip"), F.coalesce(micros(F.col("ts")), F.lit(ALWAYS_US)).alias("t"),
        F.lit(PAST_BLOCK).alias("kind"), F.lit(0).cast("long").alias("seq"), F.lit(False).alias("risky"),
        F.lit(None).cast("long").alias("until"),
    )
    return held.unionByName(past)


def user_release_inputs(failures: DataFrame, requests: DataFrame, as_of: str) -> DataFrame:
    """Requests by user name, routed to the addresses that used the name.

    Each carries the last time that the address used the name. Until the name is used
    again, only the first request counts: it releases the address, or finds an episode
    that doesn't have the name. So there are no more routed requests than failures.
    The next request is looked up within a day first, so that a popular name is
    spread over the days.
    """
    limit = lit_ts(as_of)
    name = norm_ip(F.col("user_name"))
    day = F.floor(F.col("t") / F.lit(DAY_US)).alias("day")
    asked = requests.filter((F.col("ts") <= limit) & (name != "")).select(
        name.alias("name"), micros(F.col("ts")).alias("t"), "seq"
    )
    asked = asked.groupBy("name", "t").agg(F.min("seq").alias("seq")).select("*", day)
    used = failures.filter((F.col("ts") <= limit) & (name != "")).select(name.alias("name"), micros(F.col("ts")).alias("t"), "ip")
    used = used.join(asked.select("name").distinct(), "name", "left_semi").select("*", day)
    following = Window.partitionBy("name", "day").orderBy(F.desc("t"), F.col("request").isNull())
    both = used.unionByName(asked.select("name", "t", "day", F.struct("t", "seq").alias("request")), allowMissingColumns=True)
    both = both.withColumn("next", F.min("request").over(following.rowsBetween(Window.unboundedPreceding, 0)))
    # The first request of each later day, for names that were not asked for again on the same one.
    days = asked.groupBy("name", "day").agg(F.min(F.struct("t", "seq")).alias("first"))
    days = used.select("name", "day").distinct().join(days, ["name", "day"], "full")
    later = Window.partitionBy("name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("name", "day", F.min("first").over(later).alias("later"))
    routed = both.filter(F.col("request").isNull()).join(days, ["name", "day"])
    routed = routed.withColumn("next", F.coalesce("next", "later")).filter(F.col("next").isNotNull())
    routed = routed.groupBy("ip", "name", "next").agg(F.max("t").alias("until"))
    return routed.select("ip", "next.t", F.lit(RELEASE).alias("kind"), "next.seq", F.lit(False).alias("risky"), "until")


def describe(action: Column, ip: Column, n: Column) -> Column:
    """Audit text of a decision."""
    return (
        F.when(action == BLOCKED, F.concat(F.lit("Client "), ip, F.lit(" blocked after "), plural(n, "failed login"), F.lit(".")))
        .when(
            action == IGNORED,
            F.concat(F.lit("Client "), ip, F.lit(" is allowlisted; "), plural(n, "failed login"), F.lit(" ignored.")),
        )
        .when(action == UNBLOCK, F.concat(F.lit("Client "), ip, F.lit(" unblocked.")))
        .when(action == RESET_COUNTER, F.concat(F.lit("Failure counter reset for client "), ip, F.lit(".")))
    )


def decision_rows(folded: DataFrame) -> DataFrame:
    """Decision records of the fold as keyed audit rows (no ``log_seq`` yet)."""
    d = folded.filter(F.col("rec") == "D")
    return d.select(
        "scenario",
        "ip",
        ts_of(F.col("t")).alias("ts"),
        "action",
        describe(F.col("action"), F.col("ip"), F.col("n")).alias("description"),
        F.col("t").alias("k_t"),
        "k_c",
        "k_s",
        "k_d",
    )


def failure_rows(failures: DataFrame, as_of: str) -> DataFrame:
    """'Login Failure' audit rows keyed for numbering.

    ``k_d`` is left NULL: copies of a redelivered failure are told apart in
    ``number_audit_rows``, after its shuffle, so no extra exchange is needed.
    """
    kept = failures.filter(F.col("ts") <= lit_ts(as_of))
    return kept.select(
        "ip",
        "ts",
        F.lit(LOGIN_FAILURE).alias("action"),
        F.col("message").alias("description"),
        micros(F.col("ts")).alias("k_t"),
        F.lit(FAILURE).alias("k_c"),
        F.col("seq").alias("k_s"),
        F.lit(None).cast("long").alias("k_d"),
    )


def number_audit_rows(rows: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Number each address's rows from 1 in key order, without a per-address window.

    Rows are grouped into (ip, time bucket) chunks. Chunk sizes are counted
    (a partial aggregate), turned into per-address offsets over the small
    chunk table, and added to a row number within the chunk. A flooding
    address is thereby spread over one task per bucket instead of one task.
    """
    keyed = rows.withColumn("_bucket", F.floor(F.col("k_t") / F.lit(bucket_us)).cast("long"))
    keyed = keyed.repartition("ip", "_bucket")
    # Copies of one failure (same time and seq) get keys 0, 2, 4, ...; a decision
    # taken at the n-th copy carries 2n+1 and so sorts right after it.
    copies = Window.partitionBy("ip", "_bucket", "k_t", "k_c", "k_s", F.col("k_d").isNull()).orderBy("k_t")
    keyed = keyed.withColumn(
        "k_d", F.coalesce(F.col("k_d"), ((F.row_number().over(copies) - 1) * 2).cast("long"))
    )
    sizes = keyed.groupBy("ip", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy("ip").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    within = F.row_number().over(Window.partitionBy("ip", "_bucket").orderBy("k_t", "k_c", "k_s", "k_d"))
    numbered = keyed.withColumn("_row", within).join(offsets, ["ip", "_bucket"])
    return numbered.withColumn("log_seq", (F.col("_offset") + F.col("_row")).cast("long")).drop(
        "_bucket", "_row", "_offset"
    )


class Replay:
    """Result of replaying a history: audit log, state, details, rule feed.

    ``failures`` are the accepted failures; ``more`` are further inputs
    (``carried_inputs``, ``user_release_inputs``). The fold output is kept as one
    DataFrame and projected into each result. Callers that use several results
    replace ``folded`` by a stored copy, so that the fold runs once.
    """

    def __init__(
        self,
        failures: DataFrame,
        requests: DataFrame | None,
        coverage: DataFrame | None,
        policy: Policy,
        as_of: str,
        risky: Column | None = None,
        start: str | None = None,
        more: DataFrame | None = None,
    ):
        self.failures = failures
        self.policy = policy
        self.as_of = as_of
        as_of_us = micros_of(as_of)
        self.as_of_us = as_of_us
        inputs = replay_stream(failures, requests, coverage, as_of, risky, start)
        self.folded = fold(inputs if more is None else inputs.unionByName(more), [policy], as_of_us)

    @property
    def decisions(self) -> DataFrame:
        return decision_rows(self.folded).drop("scenario")

    def audit_log(self, bucket_us: int = HOUR_US) -> DataFrame:
        """The full audit log: ip, log_seq, ts, action, description."""
        rows = failure_rows(self.failures, self.as_of).unionByName(self.decisions)
        return number_audit_rows(rows, bucket_us).select("ip", "log_seq", "ts", "action", "description")

    @property
    def client_state(self) -> DataFrame:
        """Addresses counting or blocked at ``as_of``."""
        s = self.folded.filter(F.col("rec") == "S")
        return s.select(
            "ip",
            ts_of(F.col("last_t")).alias("last_failure_at"),
            ts_of(F.col("unblock_t")).alias("unblock_at"),
            ts_of(F.col("reset_t")).alias("reset_at"),
            F.col("failures").cast("long").alias("failures"),
            F.col("blocked"),
            F.when(F.col("blocked"), F.concat(F.lit(RULE_GROUP + " - "), F.col("ip"))).alias("rule_name"),
        )

    @property
    def episode_starts(self) -> DataFrame:
        s = self.folded.filter(F.col("rec") == "S")
        return s.select("ip", ts_of(F.col("ep_t")).alias("_ep_ts"), F.col("ep_seq").alias("_ep_seq"))

    @property
    def failure_details(self) -> DataFrame:
        """Failures of the current episode of every address tracked at ``as_of``."""
        kept = self.failures.filter(F.col("ts") <= lit_ts(self.as_of))
        joined = kept.join(self.episode_starts, "ip")
        current = (F.col("ts") > F.col("_ep_ts")) | ((F.col("ts") == F.col("_ep_ts")) & (F.col("seq") >= F.col("_ep_seq")))
        return joined.filter(current).select("ip", "seq", "ts", "user_name", "message")

    @property
    def rule_feed(self) -> DataFrame:
        return rule_changes(self.decisions)


def rule_changes(audit: DataFrame) -> DataFrame:
    """Firewall rules to add for 'Blocked' rows and remove for 'Unblock' rows."""
    acted = audit.filter(F.col("action").isin(BLOCKED, UNBLOCK))
    return acted.select(
        "ts",
        F.when(F.col("action") == BLOCKED, "add").otherwise("remove").alias("op"),
        "ip",
        F.lit(RULE_GROUP).alias("rule_group"),
        F.concat(F.lit(RULE_GROUP + " - "), F.col("ip")).alias("rule_name"),
    )


def replay_scenarios(
    failures: DataFrame,
    requests: DataFrame | None,
    coverage: DataFrame | None,
    policies: Sequence[Policy],
    as_of: str,
) -> DataFrame:
    """Fold output for several policies in one pass (``scenario`` indexes ``policies``)."""
    as_of_us = micros_of(as_of)
    return fold(replay_stream(failures, requests, coverage, as_of), list(policies), as_of_us)
