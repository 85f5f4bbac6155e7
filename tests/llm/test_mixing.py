"""Source mixing: targets, the flow, and the choice of documents."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from authwatch.llm import jobs, mixing


def test_targets_stop_at_the_limit_and_share_the_rest():
    got = mixing.weighted_targets({"a": 10, "b": 1000, "c": 100}, {"a": 1, "b": 2, "c": 3}, 1110)
    assert got == pytest.approx({"a": 30, "b": 780, "c": 300})
    assert mixing.weighted_targets({"a": 10}, {"a": 1}, 100) == {"a": 30}


def cheapest(capacity: dict, quotas: dict, limit: int) -> tuple[int, int]:
    """Most words that can be placed, and the least cost of that, by trying all splits."""
    edges = [(p, s) for p in capacity for s in p]
    best = (0, 0)
    for flow in product(*(range(min(limit * capacity[p], quotas[s]) + 1) for p, s in edges)):
        used, got = dict.fromkeys(capacity, 0), dict.fromkeys(quotas, 0)
        for (p, s), n in zip(edges, flow, strict=True):
            used[p] += n
            got[s] += n
        if all(used[p] <= limit * capacity[p] for p in used) and all(got[s] <= quotas[s] for s in got):
            best = max(best, (sum(flow), -cost(used, capacity)))
    return best[0], -best[1]


def cost(used: dict, capacity: dict) -> int:
    return sum(i // capacity[p] for p, n in used.items() for i in range(n))


@pytest.mark.parametrize("quotas", [{"a": 5, "b": 3}, {"a": 2, "b": 6}, {"a": 7, "b": 7}, {"a": 0, "b": 4}])
def test_flow_is_the_cheapest(quotas):
    capacity = {("a",): 1, ("a", "b"): 3, ("b",): 2}
    used = mixing.route(capacity, quotas, max_repeats=2)
    assert (sum(used.values()), cost(used, capacity)) == cheapest(capacity, quotas, 2)


def test_documents_meet_the_quotas(spark):
    rows = [(i, ["a", "b"] if i % 3 == 0 else ["a"] if i % 3 == 1 else [None], 1 + i * 37 % 400) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, ["a"], 0)], "doc_id long, source array<string>, size long")
    docs = docs.withColumn("members", mixing.members_key(F.col("source"))).withColumn("draw", mixing.draw(1, F.col("doc_id")))
    sizes: dict = {}

    def quotas(found):
        sizes.update(found)
        return {"a": 1.2 * (found[("a",)] + found[("a", "b")]), "b": 100, None: 0.3 * found[(None,)]}

    plan = mixing.plan_mix(docs, quotas)
    taken = docs.join(plan, "members").withColumn("copies", mixing.copies())
    assert taken.count() == 901 and taken.agg(F.max("copies")).first()[0] <= 3
    got = {r[0]: r[1] for r in taken.groupBy("members").agg(F.sum(F.col("size") * F.col("copies"))).collect()}
    wanted = quotas(sizes)
    assert got["[null]"] == pytest.approx(wanted[None], abs=20)
    assert got['["a"]'] + got['["a","b"]'] == pytest.approx(wanted["a"] + wanted["b"], abs=40)
    again = docs.join(mixing.plan_mix(docs, quotas), "members").withColumn("copies", mixing.copies())
    assert taken.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0
    assert mixing.plan_mix(docs.limit(0), lambda found: {}).collect() == []


def mixed(spark, folder, docs):
    """Per source: its target and the words that the mix takes of a made-up documents table."""
    docs.write.parquet(f"{folder}/documents.parquet")
    got = jobs.source_mix(spark, str(folder))
    assert got.count() == docs.count() and got.where("taken > 3 * size").count() == 0
    return {r["source"]: (r["target"], r["taken"]) for r in got.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()}


def test_one_source_of_many_documents_is_taken_once(spark, tmp_path):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("web").alias("source"))
    assert mixed(spark, tmp_path, docs) == {"web": (600_000, 600_000)}


def test_full_sources_odd_names_and_repeated_rows(spark, tmp_path):
    """The weights are 1, 2 and 3 for the sources by name; the third one is full at three times its size."""
    sizes = {"a\x1b\"\\é": 1000, "b": 3500, "c": 200}
    rows = [(s, i) for s, n in sizes.items() for i in range(n - 1500 * (s == "b"))] + [("b", -1)] * 1500
    docs = spark.createDataFrame(rows, "source string, doc_id long").withColumn("text", F.lit("w " * 10))
    got = mixed(spark, tmp_path, docs)
    assert set(got) == set(sizes) and got["c"] == (6000, 6000)
    assert all(taken == pytest.approx(target, abs=20) for target, taken in got.values())
