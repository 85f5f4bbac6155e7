"""Spelling variants against a comparison of all pairs of words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from authwatch.llm.spelling import near_words, spelling_variants, word_keys

SCHEMA = "text string, word string, n string, root string, form string"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :]))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up words with chains of rarer and rarer misspellings, ties, very long words and odd texts."""
    rng = random.Random(6)
    letters = "abcdeéßÿ"
    times = Counter()
    for i in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(5, 9)))
        for n in (700, 130, 25, 5):
            times[word] += max(1, n - rng.randint(0, 12) * (n > 5))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at + rng.randint(0, 1) :]])
    times |= {"aabbcc": 30, "aabbc": 50, "aabbbcc": 6, "aabcc": 40, "xabbcc": 30, "long" * 3000: 40, "long" * 3000 + "é": 5,
              "tomorrow": 100, "tomorow": 20, "tomorroww": 21, "Étéété": 9, "étéété": 60}
    found = [w for w, n in times.items() for _ in range(n)]
    rng.shuffle(found)
    lines = [rng.choice([" ", "-", "7", "\n", "Ā"]).join(found[i : i + 50]) for i in range(0, len(found), 50)]
    return [*lines, None, "", "\x00 short", "TOMORROW Tomorrow", lines[0]]


def by_hand(texts: list[str | None]) -> dict[str, tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 6)
    n = {w: c for w, c in n.items() if c >= 5}
    others = {w: [o for o in n if abs(len(o) - len(w)) <= 1 and near(w, o)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x)) for w, o in others.items() if o}
    form = {w: f for w, f in best.items() if n[f] >= 5 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (w, form.get(w), root(w), n[w], len(others[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("max_blocks", [1 << 22, 8])
def test_variants_match_all_pairs(spark, texts, max_blocks):
    """Also with filters so full that they let nearly every edit through."""
    docs = spark.createDataFrame([(t, "w", "n", "r", "f") for t in texts], SCHEMA).repartition(3)
    want = by_hand(texts)
    got = spelling_variants(docs, max_blocks=max_blocks)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r["word"]: tuple(r) for r in got.collect()} == want
    assert sum(w[1] is not None and w[1] != w[2] for w in want.values()) >= 5


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_near_pair_is_found_once(spark):
    words = ["letter", "lettre", "leter", "letters", "lletter", "better", "lettes"]
    keys = word_keys(words).view("int64").tolist()
    table = spark.createDataFrame(list(zip(words, range(7), keys)), "word string, n long, key long")
    found = [frozenset((r["a"], r["b"])) for r in near_words(table).collect()]
    assert sorted(map(sorted, found)) == sorted(sorted((a, b)) for a in words for b in words if a < b and near(a, b))
