"""Groups of spelling variants: rare words next to a much more common one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. To find near words without comparing all pairs, each word's edits are
generated and looked up in Bloom filters of the vocabulary, one for each word
length. The filters are small enough to broadcast at any size of the vocabulary:
beyond what they hold well, they only let more edits through. What they let
through is joined with the vocabulary by a hash and compared letter by letter, so false
positives fall out and no near word is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.config import ship_code
from authwatch.llm.storage import stored

#: Letters of a word: a-z and U+00C0 to U+00FF; A-Z count as a-z.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
MIN_LENGTH = 6
MIN_COUNT = 5
#: How much more common than a word its form is.
RATIO = 5
#: Words from this length on share a filter.
LONG = 40
#: 64-bit blocks of all filters together; 32 MB.
MAX_BLOCKS = 1 << 22
#: Edits that are looked up at once; bounds a task's memory.
BLOCK = 1 << 21
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(total: np.ndarray) -> np.ndarray:
    x = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _codes(words: list[str], length: int) -> np.ndarray:
    """The letters of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    keys = np.empty(len(words), np.uint64)
    for length, at in _by_length(words):
        keys[at] = _mixed((_codes([words[i] for i in at], length) * _powers(length)).sum(axis=1))
    return keys


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def edit_keys(words: list[str], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length of the edits, word, hash)`` of edits of words of one length, some at a time.

    Only edits that drop a letter or put a later one of the alphabet in its place are
    made: of two near words, these lead from one to the other.
    """
    codes, powers = _codes(words, length), _powers(length)
    terms = codes * powers
    total = terms.sum(axis=1)
    step = max(1, BLOCK // (len(words) * len(LETTERS)))
    for first in range(0, length, step):
        at = slice(first, first + step)
        change = (LETTERS - codes[:, at, None]) * powers[at, None]
        word, place, letter = np.nonzero(LETTERS > codes[:, at, None])
        yield length, word, _mixed(total[word] + change[word, place, letter])
    if length > 1:
        # Letters behind the dropped one move up a place. In a run of equal letters only the last is dropped.
        moved = codes[:, 1:] * powers[:-1]
        behind = np.concatenate((np.cumsum(moved[:, ::-1], axis=1)[:, ::-1], np.zeros((len(words), 1), np.uint64)), axis=1)
        left = np.cumsum(terms, axis=1) - terms + behind
        word, place = np.nonzero(np.concatenate((codes[:, 1:] != codes[:, :-1], np.ones((len(words), 1), bool)), axis=1))
        yield length - 1, word, _mixed(left[word, place])


def _spot(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and the five bits that it has there."""
    bits = np.zeros(len(keys), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << (keys >> np.uint64(6 * i) & np.uint64(63))
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for every word of the texts that is long and common enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}")
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(run.findall((text.as_py() or b"").translate(_LOWER).decode()))
                if len(found) >= COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*found.items())], ["word", "n"])
                    found.clear()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*found.items())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _filters(words: DataFrame, max_blocks: int) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length, with two words to a block unless that takes too many."""
    length = F.least(F.char_length("word"), F.lit(LONG))
    sizes = {r[0]: r[1] for r in words.groupBy(length).count().collect()}
    share = min(0.5, max_blocks / max(1, sum(sizes.values())))
    blocks = {k: max(1, int(n * share)) for k, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for n in np.unique(lengths).tolist():
                block, bits = _spot(keys[lengths == n], blocks[n])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), n, np.int32)), pa.array(block), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"],
                )

    placed = words.select(length, "key").mapInArrow(place, "length int, block long, bits long")
    found = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    for n, bloom in filters.items():
        bloom[block[lengths == n]] = bits[lengths == n].view(np.uint64)
    return filters


def near_words(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Each pair of near words once: ``a, a_n, b, b_n``. ``words`` has distinct words with ``word, n, key``."""
    filters = words.sparkSession.sparkContext.broadcast(_filters(words, max_blocks))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for length, at in _by_length(found):
                step = max(1, BLOCK // (length * len(LETTERS)))
                for first in range(0, len(at), step):
                    own = at[first : first + step]
                    for edited, word, edits in edit_keys([found[i] for i in own], length):
                        bloom = filters.value.get(min(edited, LONG))
                        if bloom is None:
                            continue
                        block, bits = _spot(edits, len(bloom))
                        known = np.flatnonzero(bloom[block] & bits == bits)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys[own[word[known]]]), pa.array(edits[known].view(np.int64))], ["a_key", "b_key"]
                        )

    spread = words.select("word", "key").repartition("key")
    likely = spread.mapInArrow(probe, "a_key long, b_key long")
    a, b = (words.select(F.col("key").alias(f"{c}_key"), F.col("word").alias(c), F.col("n").alias(f"{c}_n")) for c in "ab")
    pairs = likely.join(b, "b_key").join(a, "a_key").where(F.levenshtein("a", "b", 1) == 1)
    return pairs.select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """The words of all texts with the common spelling that each is a variant of.

    A word is a run of letters, as long as it goes, with at least six letters and five
    occurrences. Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most
    common near word (ties: the first in code-point order) if it is at least
    five times as common as the word, else null; ``root`` is where the forms lead
    in the end, or the word itself.

    Null and empty texts have no words; repeated rows count each time. Other
    columns are ignored; an empty input gives an empty result.
    """
    ship_code()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = word_keys(batch.column(0).to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["word", "n", "key"])

    words = stored(count_words(docs, text_col).mapInArrow(hashed, "word string, n long, key long"), "vocabulary")
    pairs = near_words(words, max_blocks)
    near = pairs.select(F.inline(F.array(
        *[F.struct(F.col(w).alias("word"), (-F.col(f"{o}_n")).alias("rarity"), F.col(o).alias("form")) for w, o in ("ab", "ba")]
    )))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))
    near = near.select("word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n"))
    found = words.select("word", "n").join(near, "word", "left")
    enough = F.col("form_n") >= RATIO * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where a chain of forms ends. Each round doubles the steps taken.

    Counts grow fivefold along a chain, so it is short and has no circles.
    """
    roots = stored(forms, "roots")
    while True:
        further = roots.toDF("root", "next")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
