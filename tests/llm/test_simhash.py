"""SimHash groups against a comparison of all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from authwatch.llm.components import connected_components
from authwatch.llm.simhash import fingerprint, fingerprint_groups, links, shard_masks, tree_links

SCHEMA = "doc_id long, text string, fingerprint string, root string, component_id string, first_id string"


def by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], radius: int) -> list[int]:
    """For each value the first one that links within the radius reach."""
    first = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: unique ones, a long one with slightly edited copies, repeated rows and odd ones."""
    rng = random.Random(8)
    texts: list = [" ".join(rng.choices("abcdefgé", k=rng.randint(1, 90))) for _ in range(60)]
    base = [f"word{rng.randrange(400)}" for _ in range(900)]
    for _ in range(40):
        copy = base.copy()
        copy[rng.randrange(900)] = f"Edit{rng.random()}"
        texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one two", "ONE\x0btwo", "three", "日本語 テキスト 🙂 #tag x", "y " * 100_000]
    return [(i + 10, t) for i, t in enumerate(texts)] + [(10, texts[0]), (None, texts[1]), (None, "alone"), (5, texts[70])]


def test_groups_match_all_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, "f", "r", "c", "i") for r in rows], SCHEMA).repartition(3)
    marks = [by_hand(t) for _, t in rows]
    first = components(marks, 4)
    ids = [min((d for (d, _), f in zip(rows, first) if f == own and d is not None), default=None) for own in first]
    want = sorted(((d, f"{m:016x}", c) for (d, _), m, c in zip(rows, marks, ids)), key=repr)
    got = fingerprint_groups(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert sum(c == 5 for c in ids) > 20
    assert fingerprint_groups(docs.limit(0)).collect() == []


def clusters(seed: int, centres: int, members: int, flips: int) -> list[int]:
    """Distinct made-up fingerprints around some centres."""
    rng = random.Random(seed)
    found = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(members):
            found.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))))
    return sorted(found)


@pytest.mark.parametrize("piece_rows", [1 << 15, 40])
def test_links_join_what_is_within_the_radius(spark, piece_rows):
    """Also where a crowded shard is dealt out in pieces."""
    values = clusters(2, 12, 60, 7)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, piece_rows)
    got = {r["node"]: r["root"] for r in connected_components(found).collect()}
    roots = [got.get(v, v) for v in signed]
    first = components(values, 4)
    assert len(set(zip(roots, first))) == len(set(roots)) == len(set(first))


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_trees_find_every_link(radius):
    values = clusters(radius, 9, 50, 5)
    tree = np.sort(np.random.default_rng(4).integers(0, 3, len(values)))
    a, b = tree_links(tree, np.array(values, np.uint64), radius)
    for t in range(3):
        own = [v for v, k in zip(values, tree.tolist()) if k == t]
        found = {x: y for x, y in zip(a.tolist(), b.tolist()) if x in set(own)}
        assert [found.get(v, v) for v in own] == [own[i] for i in components(own, radius)]


@pytest.mark.parametrize("rows", [10, 10**7, 10**10, 10**13])
def test_fingerprints_within_the_radius_share_a_shard(rows):
    masks = [m % 2**64 for m in shard_masks(rows, 4)]
    rng = random.Random(rows)
    for _ in range(300):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & m == 0 for m in masks)


def test_fingerprint_of_long_text():
    text = " ".join(f"w{i % 977}" for i in range(200_000))
    assert fingerprint(text.encode()) == by_hand(text)
