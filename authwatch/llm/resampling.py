"""Importance resampling towards a target collection, with exact whole-number weights.

Words are hashed to buckets. A bucket's gain is the logarithm of how much more
common it is in the target texts than in the corpus, in thousandths and rounded
down. A document's weight is the mean gain of its words. Random noise of the Gumbel
distribution turns the highest scores into a draw without replacement.

The sum of gains is bit-sliced. Plane k of a document has one bit for each bucket,
set where bit k of the bucket's count is set; the gains have planes of the same
kind, the highest of which counts negative. The number of bits that two planes
share, times the powers of two that they stand for, adds up to the exact sum.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import ship_code
from authwatch.llm.storage import stored

BUCKETS = 10_000
SEED = 2024
#: Words from which a document takes part in the draw.
MIN_WORDS = 20
#: Documents whose planes are built at once; bounds a task's memory.
BLOCK = 64
_SCORED = "n_features long, weight long"

#: Digits, letters and all characters beyond ASCII make up words; A-Z count as a-z.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def buckets_of(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each word of a UTF-8 text, in order."""
    words = text.translate(_WORDS).split()
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall in each bucket. One number a bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                total += np.bincount(buckets_of(text.as_py() or b"", buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from its word counts; one is added to every count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits, in 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def gain_planes(gain: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The gains' bit planes, and what a bit of each stands for."""
    top = int(np.abs(gain).max()).bit_length()
    planes = _pack(np.array([gain >> j & 1 for j in range(top + 1)], bool))
    return planes, [*(1 << j for j in range(top)), -1 << top]


def gain_sums(features: list[np.ndarray], planes: np.ndarray, worth: list[int], buckets: int = BUCKETS) -> np.ndarray:
    """The sum of gains over each document's features."""
    total = np.zeros(len(features), np.int64)
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    cell, times = np.unique(owner * buckets + np.concatenate(features), return_counts=True)
    once = 1
    while len(cell):
        bits = np.zeros((len(features), buckets), bool)
        bits.ravel()[cell[times & 1 == 1]] = True
        counts = _pack(bits)
        for plane, each in zip(planes, worth, strict=True):
            total += once * each * np.bitwise_count(counts & plane).sum(axis=1, dtype=np.int64)
        cell, times, once = cell[times > 1], times[times > 1] >> 1, 2 * once
    return total


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
             min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_features, weight, score, rank``.

    ``target`` has the texts to resemble in its column ``text_col``. Of the
    documents with at least ``min_words`` words, ``percent`` of a hundred are drawn,
    rounded down; they have a rank from 1 in the order of their scores, ties by
    id. The others have none. Noise depends on the id alone, so reruns agree.

    A null or wordless text has no features and weight 0. Rows without an id share
    their noise and come last among ties. Repeated rows are drawn each by itself.
    Other columns are ignored; an empty input gives an empty result, an empty target
    favours rare words.
    """
    ship_code()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    planes, worth = gain_planes(
        gains(_bucket_counts(docs.select("text"), buckets),
              _bucket_counts(target.select(F.col(text_col).cast("string")), buckets))
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                features = [buckets_of(t.as_py() or b"", buckets) for t in part.column(1).cast(pa.binary())]
                number = np.array([len(f) for f in features])
                weight = gain_sums(features, planes, worth, buckets) // np.maximum(number, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(number), pa.array(weight)], ["doc_id", "n_features", "weight"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = docs.mapInArrow(weigh, f"doc_id {id_type}, {_SCORED}").withColumn("score", F.col("weight") + noise)
    return _ranked(stored(scored, "scores"), percent, min_words)


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` with the rank of the drawn rows.

    Rows are counted for each score first. There are some ten thousand scores at any
    size, and noise spreads rows over them, so no row waits for a sort of them all.
    """
    scored = scored.withColumn("enough", F.col("n_features") >= min_words)
    levels = scored.where("enough").groupBy("enough", "score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "enough", "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"),
        F.expr(f"sum(n) over () * {int(percent)} div 100").alias("drawn"),
    )
    place = F.row_number().over(Window.partitionBy("enough", "score").orderBy(F.asc_nulls_last("doc_id")))
    placed = scored.withColumn("place", place).join(levels, ["enough", "score"], "left")
    rank = F.col("higher") + F.col("place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
