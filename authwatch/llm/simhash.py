"""Near duplicates by SimHash fingerprints, searched in BK-trees.

A fingerprint has 64 bits, each set if most hashes of the text's four-word
shingles have it set. Fingerprints that differ in few bits are linked; groups are
the connected components of the links.

Two fingerprints that differ in at most r bits agree in all but r of m blocks of
bits. So a shard holds the fingerprints that agree in one choice of m - r blocks, and
no link crosses shards without being found in one. Each shard is a BK-tree: a
child hangs on the edge with its Hamming distance to the parent, and a search
follows only the edges within the radius of its own distance. A shard's links leave
its task as one link for each fingerprint, to the first one of its component there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from authwatch.config import ship_code
from authwatch.llm.components import connected_components
from authwatch.llm.storage import stored

SHINGLE = 4
SEED = 42
RADIUS = 4
#: Fingerprints that an evenly filled shard has at most; more blocks make for smaller shards.
SHARD_ROWS = 64
#: Fingerprints from which a shard is dealt out in pieces, every two of which meet in a task.
PIECE_ROWS = 1 << 15
#: Steps of a search that are taken at once; bounds a task's memory.
BLOCK = 1 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number; 0 without words."""
    # Without arguments, split parts at the same characters as words do: space and tab to carriage return.
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - SHINGLE + 1)]
    last = ends[min(SHINGLE, len(words)) - 1 :] - 1
    spans = zip(first.tolist(), last.tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", len(first))
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK // 16):
        bits = np.unpackbits(hashes[i : i + BLOCK // 16].view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest id
    that links reach, the row's own included; it is null only if all ids of a group
    are. Null and wordless texts have fingerprint zero and are linked like others.
    Repeated rows are rows of one group. Other columns are ignored; an empty input
    gives an empty result.
    """
    ship_code()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = stored(docs.mapInArrow(_fingerprints, f"doc_id {id_type}, fingerprint long"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(distinct.select("fingerprint"), radius)).toDF("fingerprint", "root")
    named = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(component, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            found = np.array([fingerprint(t.as_py() or b"") for t in part.column(1).cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def shard_masks(rows: int, radius: int = RADIUS) -> list[int]:
    """The bits, as signed masks, that the fingerprints of a shard share, for each kind of shard.

    The more fingerprints there are, the more blocks they are cut into, and the more bits are shared.
    """
    blocks = radius + 1
    while blocks < 2 * radius and rows / 2 ** (64 * (blocks - radius) / blocks) > SHARD_ROWS:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(distinct: DataFrame, radius: int = RADIUS, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within the radius of each other, if need be over others.

    ``distinct`` has one column of distinct fingerprints.
    """
    masks = shard_masks(distinct.count(), radius)
    fingerprint = F.col("fingerprint")
    shards = F.array(*[F.struct(F.lit(i).alias("kind"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    rows = distinct.select(F.explode(shards).alias("shard"), "fingerprint").select("shard.*", "fingerprint")
    large = rows.groupBy("kind", "bits").agg(F.ceil(F.count("*") / piece_rows).alias("pieces")).where("pieces > 1")
    rows = rows.join(stored(large, "large-shards"), ["kind", "bits"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "pieces"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    tree = F.struct("kind", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    dealt = rows.select(F.xxhash64(tree).alias("tree"), "fingerprint").repartition("tree").sortWithinPartitions("tree")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, values in _whole_trees(batches):
            a, b = tree_links(tree, values, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(search, "a long, b long").distinct()


def _whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted rows, many trees at a time and none cut."""
    tree, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        tree = np.concatenate((tree, batch.column(0).to_numpy()))
        values = np.concatenate((values, batch.column(1).to_numpy().view(np.uint64)))
        end = int(np.searchsorted(tree, tree[-1])) if len(tree) else 0
        if end >= PIECE_ROWS:
            yield tree[:end], values[:end]
            tree, values = tree[end:], values[end:]
    if len(tree):
        yield tree, values


def tree_links(tree: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each fingerprint that has one within the radius in its tree, to its component's first there.

    ``tree`` names the tree of each value and is sorted.
    """
    # Equal values come of two trees whose names fall together; links between them are links all the same.
    roots = np.searchsorted(tree, tree)
    edges, children = _grow(values, roots)
    first = np.arange(len(values))
    open_ = [(first, roots)]
    while open_:
        item, node = open_.pop()
        if len(item) > BLOCK:
            open_ += [(item[BLOCK:], node[BLOCK:])]
            item, node = item[:BLOCK], node[:BLOCK]
        # What hangs below a node stands behind it, so each pair is met once, from its later one.
        item, node = item[node < item], node[node < item]
        distance = np.bitwise_count(values[item] ^ values[node]).astype(np.int64)
        near = distance <= radius
        first = _joined(first, item[near], node[near])
        start = np.searchsorted(edges, 65 * node + np.maximum(distance - radius, 0))
        number = np.searchsorted(edges, 65 * node + np.minimum(distance + radius, 64), "right") - start
        if number.any():
            inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            open_.append((np.repeat(item, number), children[np.repeat(start, number) + inner]))
    linked = np.flatnonzero(first != np.arange(len(first)))
    return values[linked], values[first[linked]]


def _grow(values: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All trees, level by level: the sorted edges, as 65 * parent + distance, and the child on each."""
    edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    item = np.flatnonzero(roots != np.arange(len(values)))
    node = roots[item]
    while len(item):
        edge = 65 * node + np.bitwise_count(values[item] ^ values[node])
        found, first, at = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(found)
        children.append(item[first])
        node = item[first][at]
        item, node = item[node != item], node[node != item]
    order = np.argsort(np.concatenate(edges))
    return np.concatenate(edges)[order], np.concatenate(children)[order]


def _joined(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of each one's component, after the links between ``a`` and ``b``."""
    while True:
        x, y = first[a], first[b]
        apart = x != y
        if not apart.any():
            return first
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        first = first.copy()
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first[first] != first).any():
            first = first[first]
