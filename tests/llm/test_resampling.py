"""Importance resampling against a count by hand, on made-up texts with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from authwatch.llm.resampling import buckets_of, gain_planes, gain_sums, resample

SCHEMA = "doc_id long, text string, score string, rank string, n string, weight string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: half of them in the target's vocabulary, some odd."""
    rng = random.Random(3)
    common, wanted = ([f"{p}{i}é" for i in range(40)] for p in ("a", "b"))
    found = [" ".join(rng.choices(common if i % 2 else wanted + common, k=rng.randint(15, 60))) for i in range(200)]
    odd = [None, "", "  \n-- !!", "Ünder_score ÜNDER 7up", "spam " * 40_000, "x" * 300_000, "日本語 テキスト\x00mid"]
    return [(i, t) for i, t in enumerate(found + odd)] + [(3, found[3]), (None, found[4]), (None, found[4])]


def by_hand(rows: list[tuple], target: list[str], percent: int) -> Counter:
    own, aim = Counter(), Counter()
    for total, all_texts in ((own, [t for _, t in rows]), (aim, target)):
        for text in all_texts:
            total.update(zlib.crc32(w.encode()) % 10_000 for w in words(text))
    s, t = own.total(), aim.total()
    scored = []
    for doc_id, text in rows:
        gain = [
            math.floor(1000 * math.log((aim[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000))))
            for b in (zlib.crc32(w.encode()) % 10_000 for w in words(text))
        ]
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        scored.append((doc_id, len(gain), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = order[: len(order) * percent // 100]
    ranked = [(*r, i) for i, r in enumerate(drawn, 1)]
    return Counter(ranked + [(*r, None) for r in (Counter(scored) - Counter(drawn)).elements()])


@pytest.mark.parametrize("percent", [10, 97])
def test_draw_equals_a_count_by_hand(spark, texts, percent):
    target = [" ".join(f"b{i}é" for i in range(40)), None, "A0É b1é"]
    docs = spark.createDataFrame([(*r, "s", "r", "n", "w") for r in texts], SCHEMA).repartition(3)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == by_hand(texts, target, percent)


def test_draw_favours_texts_like_the_target(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in texts if i is not None and i < 200], "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(f"b{i}é" for i in range(40)) * 50,)], "text string")
    drawn = [r["doc_id"] for r in resample(docs, target, 25).where("rank is not null").collect()]
    assert len(drawn) >= 40 and sum(i % 2 == 0 for i in drawn) > 0.75 * len(drawn)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert resample(none, docs).collect() == []
    assert resample(docs, none).count() == len(texts)


def test_bit_planes_add_up_to_the_exact_sum():
    rng = np.random.default_rng(1)
    gain = rng.integers(-9000, 12_000, 70)
    features = [rng.integers(0, 70, n) for n in (0, 1, 5, 3000)]
    planes, worth = gain_planes(gain)
    assert gain_sums(features, planes, worth, 70).tolist() == [int(gain[f].sum()) for f in features]


def test_words_are_letters_digits_and_all_beyond_ascii():
    text = "Ab-C9 d_é\tÉ"
    assert buckets_of(text.encode()).tolist() == [zlib.crc32(w.encode()) % 10_000 for w in ("ab", "c9", "d", "é", "É")]
