"""A brute-force replay: one address at a time, one input at a time, in plain Python.

It follows the state-machine rules literally (no jumps, no Arrow, no
bucketed numbering) and serves as the check for the Spark replay.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

FAIL, RELEASE, NAMED = 1, 2, 3


def replay(failures, releases, allow, policy, as_of: datetime, named=(), start=None, held=None, past=None):
    """``failures``: (ip, ts, seq, user, risky); ``releases``: (ip, ts, seq);
    ``allow``: ip -> (always, covered_from); ``named``: (user, ts, seq), requests by user name.
    To carry on from ``start``: ``held``: ip -> (failures, blocked, until); ``past``: ip -> times of
    earlier blocks, None if unknown. Returns (audit rows, states)."""
    held, past = held or {}, past or {}
    inputs = defaultdict(list)
    for ip, ts, seq, user, risky in failures:
        if ts <= as_of:
            inputs[ip].append((ts, FAIL, seq, user, risky))
    for ip, ts, seq in releases:
        if ts <= as_of:
            inputs[ip].append((ts, RELEASE, seq, None, False))
    for ip, (always, since) in allow.items():
        if not always and since is not None and since <= as_of:
            inputs[ip].append((max(since, start or since), 0, 0, None, False))
        elif always and start and ip in held:
            inputs[ip].append((start, 0, 0, None, False))
    for ip in held:
        inputs[ip] += []
    for ip in inputs:
        inputs[ip] += [(ts, NAMED, seq, user, False) for user, ts, seq in named if ts <= as_of]
    audit, states = [], {}
    reset = timedelta(minutes=policy.reset_minutes)
    for ip, rows in inputs.items():
        rows.sort(key=lambda r: (r[0], min(r[1], RELEASE), r[2]))
        always = allow.get(ip, (False, None))[0]
        out = []
        mode, count, reset_at, deadline, blocks, last = "absent", 0, None, None, [], None
        allowed, users = always, set()
        undated = sum(b is None for b in past.get(ip, ()))
        blocks = sorted(b for b in past.get(ip, ()) if b is not None)
        if ip in held:
            count, blocked, until = held[ip]
            mode = "blocked" if blocked else "counting"
            deadline, reset_at = (until, None) if blocked else (None, until)

        def expire(t):
            nonlocal mode
            if mode == "counting" and reset_at is not None and reset_at < t:
                out.append((reset_at, "Reset Counter"))
                mode = "absent"
            elif mode == "blocked" and deadline is not None and deadline < t:
                out.append((deadline, "Unblock"))
                mode = "absent"

        for ts, kind, seq, user, risky in rows:
            expire(ts)
            if kind == 0:
                allowed = True
                if mode == "blocked":
                    deadline = ts if deadline is None else min(deadline, ts)
                continue
            if kind == RELEASE or kind == NAMED:
                if kind == NAMED and user not in users:
                    continue
                if mode == "blocked":
                    deadline = ts if deadline is None else min(deadline, ts)
                continue
            out.append((ts, "Login Failure"))
            if mode == "absent":
                mode, count, users = "counting", 0, set()
            users.add(user)
            count += 1
            last = ts
            if mode != "counting":
                continue
            reset_at = ts + reset
            if count >= (1 if risky else policy.threshold):
                if allowed:
                    out.append((ts, "Ignored"))
                    continue
                if policy.retention_days is not None:
                    prior = [b for b in blocks if b >= ts - timedelta(days=policy.retention_days)]
                else:
                    prior = list(blocks)
                if policy.block_hours is None:
                    deadline = None
                else:
                    deadline = ts + timedelta(hours=policy.block_hours + (len(prior) + undated) * policy.penalty_hours)
                blocks.append(ts)
                mode, reset_at = "blocked", None
                out.append((ts, "Blocked"))
        expire(as_of)
        if mode != "absent":
            states[ip] = (mode == "blocked", count, last, deadline if mode == "blocked" else None,
                          reset_at if mode == "counting" else None)
        for n, (ts, action) in enumerate(out, start=1):
            audit.append((ip, n, ts, action))
    return audit, states
