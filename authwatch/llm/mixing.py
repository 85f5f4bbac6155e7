"""Mixing sources to target weights by a min-cost flow.

Documents may belong to several sources. They are aggregated by membership
pattern (the set of their sources); the words of each pattern can serve any of
its sources, at a cost that rises with each repetition. The flow that meets the
sources' quotas at least cost says how many words of a pattern the mix takes.
Within a pattern, documents are then chosen in a seeded random order.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.storage import small_table

MAX_REPEATS = 3
#: Leading bits of the random order by which words are summed before any row is ordered.
SLICE_BITS = 14


def weighted_targets(sizes: Mapping[str, int], weights: Mapping[str, float], total: float,
                     max_repeats: int = MAX_REPEATS) -> dict[str, float]:
    """Shares of ``total`` by weight; none above ``max_repeats`` times its source's size.

    What a full source can't take is shared among the others by weight. If all
    are full, the rest is left out.
    """
    targets: dict[str, float] = {}
    open_, left = dict(weights), float(total)
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > max_repeats * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_.items()}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def route(capacity: Mapping[tuple, int], quotas: Mapping[str, int], max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words that each pattern gives when the quotas are met as far as possible at least cost.

    The n-th use of a pattern's words costs n, so repetition is spread evenly.
    Successive cheapest paths run from a source with quota left to a pattern with
    room, if need be through words that another source gives back. Sources without
    a common pattern are solved apart.
    """
    members = defaultdict(list)
    for pattern in capacity:
        for source in pattern:
            members[source].append(pattern)
    given: dict[tuple, dict] = {p: defaultdict(int) for p in capacity}
    used = dict.fromkeys(capacity, 0)
    for start in sorted(quotas, key=repr):
        need = quotas[start]
        while need > 0:
            # Cheapest pattern with room that words can reach from this source.
            back: dict = {start: None}
            reached, best = [start], None
            for source in reached:
                for pattern in members[source]:
                    if pattern in back:
                        continue
                    back[pattern] = source
                    if capacity[pattern] and (level := used[pattern] // capacity[pattern]) < max_repeats:
                        best = min(best or (level, len(reached), pattern), (level, len(reached), pattern), key=lambda b: b[:2])
                    for other, words in given[pattern].items():
                        if words > 0 and other not in back:
                            back[other] = pattern
                            reached.append(other)
            if best is None:
                break
            level, _, pattern = best
            path, node = [], pattern
            while node != start:
                source = back[node]
                taken_from = back[source]
                path.append((node, source, taken_from))
                node = taken_from if source != start else start
            flow = min(need, (level + 1) * capacity[pattern] - used[pattern],
                       *(given[p][s] for _, s, p in path if p is not None))
            used[pattern] += flow
            need -= flow
            for to, source, frm in path:
                given[to][source] += flow
                if frm is not None:
                    given[frm][source] -= flow
    return used


def members_key(members: Column) -> Column:
    """A membership pattern as canonical text; a null source is a source of its own."""
    return F.to_json(F.array_sort(F.array_distinct(members)))


def draw(seed: int, *identity: Column) -> Column:
    """A document's place in the seeded random order; documents alike in ``identity`` share it."""
    return F.xxhash64(F.lit(seed), *identity)


def draw_apart(*order: str) -> Column:
    """``draw`` with a place of its own for each of several rows that share one, in the given order."""
    copy = F.row_number().over(Window.partitionBy("draw").orderBy(*order))
    return F.when(copy == 1, F.col("draw")).otherwise(F.xxhash64("draw", copy))


def plan_mix(docs: DataFrame, quotas: Callable[[dict], Mapping], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How to choose documents from each pattern: ``members, passes, cut, extra``.

    ``docs`` has ``members`` (see :func:`members_key`), ``draw`` and ``size`` (a
    word count). ``quotas`` gets the size of each pattern, as a dict from tuples
    of sources, and returns the words wanted from each source. Only one row per
    pattern reaches the driver. :func:`copies` applies the plan.

    The rest of a pattern's words, after whole passes, is met by the documents before
    ``cut`` in the random order. What is then missing is met by ``extra`` ones,
    each time the document whose size comes nearest, as long as that helps.
    """
    spark = docs.sparkSession
    found = docs.groupBy("members").agg(F.sum("size")).collect()
    names = {tuple(json.loads(r[0])): r[0] for r in found}
    sizes = {tuple(json.loads(r[0])): int(r[1]) for r in found}
    used = route(sizes, {s: round(q) for s, q in quotas(sizes).items()}, max_repeats)
    rows = [(names[p], *(divmod(used[p], n) if n else (1, 0))) for p, n in sizes.items()]
    plan = small_table(spark, rows, "members string, passes long, rest long")

    piece = F.shiftright("draw", 64 - SLICE_BITS)
    slices = docs.groupBy("members", piece.alias("slice")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("members").orderBy("slice"))
    slices = slices.withColumn("before", running - F.col("words")).join(plan, "members")
    edge = slices.where("before <= rest and before + words > rest").select("members", "slice", "before", "rest")
    drawn = docs.withColumn("slice", piece).join(edge, ["members", "slice"]).withColumn(
        "reached", F.col("before") + F.sum("size").over(Window.partitionBy("members").orderBy("draw"))
    )
    fits = F.col("reached") <= F.col("rest")
    cut = drawn.groupBy("members").agg(
        F.min(F.when(~fits, F.col("draw"))).alias("cut"),
        F.min(F.col("rest") - F.when(fits, F.col("reached")).otherwise(F.col("before"))).alias("gap"),
    )
    found = {r["members"]: r.asDict() | {"extra": []} for r in cut.collect()}
    while open_ := [(m, c["gap"], c["cut"], c["extra"]) for m, c in found.items() if c["gap"] > 0]:
        gaps = small_table(spark, open_, "members string, gap long, cut long, extra array<long>")
        missing = F.abs(F.col("size") - F.col("gap"))
        others = docs.join(gaps, "members").where((F.col("draw") >= F.col("cut")) & (missing < F.col("gap")))
        others = others.where(~F.array_contains("extra", F.col("draw")))
        best = others.groupBy("members").agg(F.min(F.struct(missing.alias("off"), "draw", "size")).alias("best")).collect()
        for m in {m for m, *_ in open_} - {r["members"] for r in best}:
            found[m]["gap"] = 0
        for r in best:
            found[r["members"]]["extra"].append(r["best"]["draw"])
            found[r["members"]]["gap"] -= r["best"]["size"]
    whole = [(m, n, c.get("cut"), c.get("extra", [])) for m, n, _ in rows for c in [found.get(m, {})]]
    return small_table(spark, whole, "members string, passes long, cut long, extra array<long>")


def copies() -> Column:
    """How often the mix takes a document, from its ``draw`` and its pattern's plan."""
    once = F.coalesce(F.col("draw") < F.col("cut"), F.lit(False)) | F.array_contains("extra", F.col("draw"))
    return (F.col("passes") + once.cast("long")).cast("int")


def weigh_sources(sizes: Mapping[tuple, int], weights: tuple = (1, 2, 3)) -> dict:
    """Targets for patterns of one source each: sources by code point, null last, weigh ``weights`` in turn."""
    names = sorted((p[0] for p in sizes), key=lambda s: (s is None, s or ""))
    own = {s: sizes[(s,)] for s in names}
    return weighted_targets(own, {s: weights[i % len(weights)] for i, s in enumerate(names)}, sum(own.values()))
