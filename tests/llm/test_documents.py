"""Document operators against brute force, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from authwatch.llm.components import connected_components
from authwatch.llm.exact_duplicates import build_index, exact_duplicates
from authwatch.llm.line_templates import drop_recurring_lines
from authwatch.llm.near_duplicates import _closest, near_duplicates, one_per_group
from authwatch.llm.packing import pack_documents, pack_lengths
from authwatch.llm.quality import judge
from authwatch.llm.sharding import fill_table, place_in_shards
from authwatch.llm.token_files import PerfectHash, read_tokens, write_tokens
from authwatch.llm.tokens import Encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, set_id string, keep_id long, leaf string, size string, slot string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: unique ones, edited and exact copies, repeated rows, nulls and blanks."""
    rng = random.Random(5)
    texts: list[str | None] = [" ".join(prose(i, 30 + 7 * i)) for i in range(30)]
    base = prose(99, 200)
    for i in range(25):
        copy = base.copy()
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(200)] = f"edit{i}x{rng.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(base), " ".join(base).upper(), None, "", " \t\n", "one two", "ONE  two", "a\x0bb c\td\ne", "x " * 5000]
    texts += ["spam spam spam spam spam spam " * 3, "line of text here\nline of text here\n\n other  line \n", "日本語 テキスト 🙂 #tag"]
    found = [(i, t) for i, t in enumerate(texts)]
    return found + found[:3] + [(None, "no id at all"), (None, texts[0]), (7, "another text under a used id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "x", -1, "y", "z", "s") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_match_all_pairs(docs, rows, none):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for (i, _), g in zip(rows, group, strict=True):
        smallest[g] += [i] if i is not None else []
    expected = Counter()
    for (i, _), s, g in zip(rows, sets, group, strict=True):
        component = min(smallest[g], default=None) if s else i
        expected[i, len(s), component, i == component] += 1
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    assert near_duplicates(none).collect() == []


def test_texts_without_an_id_or_under_a_used_one_all_stay(spark):
    texts = [" ".join(prose(500 + i, 60)) for i in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:8]] + [(8, texts[8])]
    repeated = [(None, texts[0]), (9, texts[4] + " end"), (None, texts[8] + " end"), (7, texts[5])]
    df = spark.createDataFrame(rows + repeated + [(None, None), (3, "")], "doc_id long, text string")
    kept = Counter(map(tuple, one_per_group(df).collect()))
    assert kept == Counter([*rows, (None, None), (3, "")])


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (100, 100), (101, 100), (205, 200), (205, 203)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 200: 200, 203: 200, 205: 200}


def test_exact_duplicates(docs, rows, none, spark):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected, seen = Counter(), set()
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        kept = i == keep and (i, t or "") not in seen
        seen.add((i, t or ""))
        expected[i, keep, len(ids), kept, hashlib.sha256((t or "").encode()).hexdigest()] += 1
    for bucket_rows in (4, 100_000):
        assert Counter(map(tuple, exact_duplicates(docs, bucket_rows=bucket_rows).collect())) == expected
    assert exact_duplicates(none).collect() == []


def test_index_buckets_split_when_full(docs, tmp_path):
    index = build_index(docs, f"file://{tmp_path}/index", bucket_rows=8)
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert len(sizes) > 4 and max(sizes.values()) <= 8
    prefixes = [format(int(p), "b").zfill(int(d)) if int(d) else "" for d, p in (b.split("_") for b in sizes)]
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)


def test_quality_measures_match_a_plain_count(docs, rows, none):
    expected = Counter()
    for i, t in rows:
        w = WORD.findall(t or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        symbols = sum(c in "#*$%&|<>" for c in t or "")
        expected[i, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == expected
    assert judge(none).collect() == []


def test_quality_rules_tell_prose_from_junk(spark):
    names = iter(prose(1, 30))
    clean = " ".join(f"The {a} of the old {b} was on a {c}, and it was not {a}{b}." for a, b, c in zip(names, names, names))
    junk = [" ".join(f"word{i}***" for i in range(60)), " | ".join(f"menu{i}" for i in range(60)), clean.upper()]
    kept = judge(spark.createDataFrame(list(enumerate([clean, *junk])), "doc_id long, text string"))
    assert [r["kept"] for r in kept.orderBy("doc_id").collect()] == [True, False, False, False]
    assert [r["doc_id"] for r in kept.where("kept").collect()] == [0]


def test_recurring_lines_go_from_all_but_the_first(spark, docs, none):
    own = ["\n".join(" ".join(prose(100 * i + j, 12)) for j in range(6)) for i in range(8)]
    notice = "All content on this page was last changed on {} March by the editors"
    rows = [(i, f"{notice.format(10 + i)}\n{t}\nshort line", "n") for i, t in enumerate(own)]
    rows += [(20 + i, own[0] + "\n" + own[1], "copy") for i in range(9)] + [(40, None, "n"), (41, "", "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, leaf string")
    got = {r["doc_id"]: r for r in drop_recurring_lines(df).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i]["text"] == (text.split("\n", 1)[1] if 0 < i < 8 else text)
        assert got[i]["n_dropped_lines"] == (1 if 0 < i < 8 else 0)
    assert drop_recurring_lines(docs).count() == docs.count()
    assert drop_recurring_lines(none).collect() == []


def test_long_passages_recur_in_two_documents(spark):
    passage, start = " ".join(prose(900, 60)), " ".join(prose(901, 4))
    own = [" ".join(prose(910 + i, 80)) for i in range(5)]
    rows = [(0, f"{own[0]}\n{passage}"), (1, f"{passage}\n{own[1]}"), (2, own[2])]
    # Lines of one length and beginning that have little else in common.
    half = prose(920, 20)
    rows += [(3 + i, f"{own[3 + i]}\n{start} {' '.join(half + prose(930 + i, 36))}") for i in range(2)]
    got = dict(map(tuple, drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect()))
    assert got == dict(rows) | {1: own[1]}


def test_only_copies_keep_what_they_share(spark):
    notice = " ".join(prose(940, 70))
    own = [[" ".join(prose(950 + 20 * i + j, 12)) for j in range(2 if i else 30)] for i in range(7)]
    rows = [(i, "\n".join([notice, *lines])) for i, lines in enumerate(own)]
    # Most of these texts is the notice; the last ones are edited copies of a long text with it.
    rows += [(20 + i, "\n".join([notice, *own[0][:-1], " ".join(prose(980 + i, 12))])) for i in range(6)]
    rows += [(30, rows[3][1]), (3, rows[3][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, drop_recurring_lines(df).select("doc_id", "text").collect()))
    assert got == Counter((i, t if i == 0 or 20 <= i < 30 else t.split("\n", 1)[1]) for i, t in rows)


def test_encoder_equals_the_tokenizer():
    encoder = Encoder.of(tokenizer_path())
    texts = ["", " ", "a  b\n\n c\t\td  ", "it's  don't\n's", "naïve café, ñu! x_1 ünï", "日本語 テ🙂", "a b 　c", "é́x",
             "x  <|endoftext|> y", "\x1c a\x1d b \x85 c", "Ωmega aΩ βeta12 3.5%", " " * 50 + "w" * 3000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def tokens(text: str | None, end: int) -> np.ndarray:
    return np.array([*Encoder.of(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_id_once(docs, rows, none):
    got = pack_documents(docs, tokenizer_path(), capacity=256, with_ids=True).collect()
    places = defaultdict(list)
    for r in got:
        assert r["length"] * 4 == len(r["ids"]) and zlib.crc32(r["ids"]) == r["ids_crc32"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 256
    expected = Counter()
    for i, t in rows:
        ids = tokens(t, 1)
        expected.update((i, s, ids[s : s + 256].tobytes(), len(ids)) for s in range(0, len(ids), 256))
    assert Counter((r["doc_id"], r["start"], bytes(r["ids"]), r["doc_tokens"]) for r in got) == expected
    assert pack_documents(none, tokenizer_path()).collect() == []


def test_pack_lengths_is_tight_and_small():
    rng = random.Random(1)
    histogram = Counter(min(2048, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(50_000))
    histogram[2048] += 10**9
    runs = pack_lengths(histogram)
    placed = Counter()
    for length, first, last, _, _ in runs:
        placed[length] += last - first + 1
    assert placed == histogram and len(runs) < 20_000
    used = sum(n * k for n, k in histogram.items())
    assert used / (2048 * (1 + max(s + last - first for _, first, last, s, _ in runs))) > 0.99


def test_token_files_round_trip(spark, docs, rows, none, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    write_tokens(docs, folder, tokenizer_path())
    got = read_tokens(spark, folder, docs.select("doc_id").distinct()).orderBy("start").collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == Counter(
        (i, len(ids), zlib.crc32(ids.tobytes())) for i, t in rows for ids in [tokens(t, 2)]
    )
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    missing = spark.createDataFrame([(10**12,), (-5,)], "doc_id long")
    assert read_tokens(spark, folder, missing).collect() == []
    write_tokens(none, f"{folder}-none", tokenizer_path())
    assert read_tokens(spark, f"{folder}-none", missing).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 20_000))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_shard_table_is_even_and_stable(docs, none):
    names = [f"s{i}" for i in range(12)]
    table = fill_table(names, 5003)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = fill_table(names[:-1], 5003)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != "s11") < 0.25 * 5003
    placed = place_in_shards(docs, names)
    assert placed.columns == [c for c in docs.columns if c != "slot"] + ["slot", "shard"]
    assert placed.where("shard is null").count() == 0 and placed.count() == docs.count()
    assert placed.groupBy("doc_id", "text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert place_in_shards(none, names).collect() == []


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the test tables")
def test_pipeline_keeps_columns_and_packs(spark, data_root):
    import corpus_pipeline

    docs = corpus_pipeline.documents(spark, f"{data_root}/sf0.001")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0.7 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_the_most_similar_signature_within_reach_becomes_a_candidate():
    rng = np.random.default_rng(3)
    marks = rng.integers(0, 256, (60, 128), dtype=np.uint8)
    marks[31, :100] = marks[7, :100]
    marks[50] = marks[7]
    shared = np.ones(59, bool)
    shared[39] = False  # rows 40 and on are another region
    pairs = {tuple(p) for p in _closest(marks, shared).T.tolist()}
    assert (7, 31) in pairs and (31, 7) in pairs
    assert not any((a < 40) != (b < 40) for a, b in pairs)
