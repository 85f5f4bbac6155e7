"""Findings against the collected audit log and the laws that tie them to the policy."""

from __future__ import annotations

from collections import defaultdict

from authwatch.plans import findings, replay


def test_failures_while_blocked_equal_a_walk_through_the_log(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected, number, block = defaultdict(list), defaultdict(int), {}
    for r in replay.block_decision_replay(spark, folder).orderBy("ip", "log_seq").collect():
        if r["action"] == "Blocked":
            number[r["ip"]] += 1
            block[r["ip"]] = (r["ip"], number[r["ip"]], r["ts"])
        elif r["action"] == "Unblock":
            del block[r["ip"]]
        elif r["ip"] in block:
            expected[block[r["ip"]]].append(r["ts"])
    got = findings.failures_while_blocked(spark, folder).collect()
    assert {tuple(r) for r in got} == {(*k, len(v), min(v), max(v)) for k, v in expected.items()} != set()


def test_attacks_that_no_block_stops(spark, data_root):
    folder = f"{data_root}/sf0.001"
    threshold = replay.policy_of(replay.tables(spark, folder)).threshold
    for r in findings.slow_attackers(spark, folder).collect():
        assert threshold <= r["failures"] <= r["episodes"] * (threshold - 1)
    assert all(r["ips"] >= 2 for r in findings.distributed_account_attacks(spark, folder).collect())


def test_reports_name_open_blocks_and_rules_out_of_step(spark, data_root):
    folder = f"{data_root}/sf0.001"
    locked = findings.locked_out_accounts(spark, folder).collect()
    assert len({(r["user_key"], r["ip"]) for r in locked}) == len(locked)
    rules = findings.firewall_rule_reconcile(spark, folder).collect()
    held = {r["ip"] for r in replay.tables(spark, folder)["client_status"].where("rule_name is not null").collect()}
    assert all((r["op"] == "add") == (r["ip"] in held) for r in rules)
