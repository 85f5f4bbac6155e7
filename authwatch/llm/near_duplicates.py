"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; groups are the connected components of the links.

Documents with equal sets collapse to one set first. Each set gets a signature
of MinHash values. Every tree of the forest sorts all sets by another run of
those values, so sets that share a long prefix stand together. Candidates in
such an order are a set's neighbours, the most similar set a little further off
and, at every prefix depth at which its region still has company, the region's most
typical member: a text and its many edited copies often resemble the original only,
not each other. A crowded region
is thereby searched at greater depth than a sparse one, and the number of
candidates grows with the number of sets, not with the square of a group.
Every candidate pair is confirmed on the full shingle sets. A set that resembled a
member of a group without reaching the similarity is then held against the
group's best-linked member as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.config import ship_code
from authwatch.llm.components import connected_components
from authwatch.llm.storage import stored
from authwatch.llm.words import shingles

TREES, DEPTH, HASHES = 8, 6, 128
#: Members from which a region gets a most typical one; smaller ones are covered by neighbours.
CROWD = 4
#: Places before and after a set among which its most similar one is sought.
REACH = 48
#: Sets whose signatures agree less are not confirmed: four standard deviations below 0.75.
PLAUSIBLE = 0.6
#: Sets of a sorted order that are searched at once; bounds a task's memory.
BLOCK = 1 << 15

_A = np.random.default_rng(7).integers(0, 2**63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the row's group, itself included;
    ``kept`` marks the rows with that id. A null or wordless text has no
    shingles and is linked with nothing. Repeated rows are rows of one group;
    a null id never is a group's smallest unless all its ids are null. Other
    columns are ignored. An empty input gives an empty result.
    """
    found = _grouped(docs, id_col, text_col)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    A row is known by its id and text together, so different texts without an id,
    or under the same one, all stay. Repeated rows count as one.
    """
    found = _grouped(docs, id_col, text_col)
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = found.where("root is not null").groupBy("root").agg(F.min(own).alias("own"))
    kept = first.select("own.doc_id", "own.text_hash").union(
        found.where("root is null").select("doc_id", "text_hash").distinct()
    )
    rows = docs.withColumn("_text_hash", F.xxhash64(F.col(text_col).cast("string")))
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("k.doc_id")) & (F.col("d._text_hash") == F.col("k.text_hash"))
    rows = rows.alias("d").join(kept.alias("k"), same, "left_semi")
    return rows.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, n_shingles, root, component_id``; ``root`` names the group."""
    ship_code()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        docs.mapInArrow(
            _sketch,
            f"doc_id {id_type}, text_hash long, n_shingles long, set_id binary, orders array<binary>, marks binary",
        ),
        "sketches",
    )
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min(own).alias("own"), F.first("orders").alias("orders"), F.first("marks").alias("marks")
    )
    sets = stored(sets.select("set_id", "own.doc_id", "own.text_hash", "orders", "marks"), "sets")
    groups = _groups(_candidates(sets), sets, docs)
    named = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "root").select("set_id", "root", "component_id")
    component = sets.select("set_id", "doc_id").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    found = sketches.select("doc_id", "text_hash", "n_shingles", "set_id").join(component, "set_id", "left")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", "root", component_id.alias("component_id"))


def _signature(items: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, 2**64 - 1, np.uint64)
    for i in range(0, len(items), 2048):
        np.minimum(low, (_A * items[i : i + 2048]).min(axis=1), out=low)
    return (low ^ (low >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def _set_id(items: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    other = (items ^ (items >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.array([items.sum(), (other ^ (other >> np.uint64(32))).sum() + np.uint64(len(items))], np.uint64).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            counts, ids, orders, marks = [], [], [], []
            for text in part.column(1).cast(pa.binary()):
                items = shingles(text.as_py() or b"")
                counts.append(len(items))
                if not len(items):
                    for out in (ids, orders, marks):
                        out.append(None)
                    continue
                low = _signature(items)
                ids.append(_set_id(items))
                run = (low >> np.uint64(32)).astype(">u4").reshape(TREES, -1)[:, :DEPTH]
                orders.append([bytes([t]) + run[t].tobytes() for t in range(TREES)])
                marks.append((low >> np.uint64(24)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), part.column(2), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(orders, pa.list_(pa.binary())), pa.array(marks, pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_id", "orders", "marks"],
            )


def _candidates(sets: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of set ids that one of the sorted orders suggests."""
    rows = sets.select(F.explode("orders").alias("place"), "set_id", "marks")
    ordered = rows.repartitionByRange("place", "set_id").sortWithinPartitions("place", "set_id")
    return ordered.mapInArrow(_neighbours, "a binary, b binary").distinct()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            held += zip(*(part.column(i).to_pylist() for i in range(3)), strict=True)
            if len(held) >= BLOCK:
                yield _search(held)
                held = held[-REACH:]  # the next block's first neighbours
    if len(held) > 1:
        yield _search(held)


def _closest(marks: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Pairs of each row with the one whose signature agrees best, within reach and its region."""
    region = np.concatenate(([0], np.cumsum(~shared)))
    best, at = np.zeros(len(marks), np.int64), np.full(len(marks), -1)
    for step in range(3, REACH + 1):
        left = np.flatnonzero(region[step:] == region[:-step])
        if not len(left):
            break
        agree = np.count_nonzero(marks[left] == marks[left + step], axis=1)
        for own, other in ((left, left + step), (left + step, left)):
            better = agree > best[own]
            best[own[better]], at[own[better]] = agree[better], other[better]
    found = np.flatnonzero(at >= 0)
    return np.stack([found, at[found]])


def _search(rows: list[tuple]) -> pa.RecordBatch:
    """Plausible pairs among rows ``(place, set_id, marks)`` sorted by place."""
    n = len(rows)
    place = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(n, -1)
    marks = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(n, HASHES)
    same = place[1:] == place[:-1]
    shared = same[:, 0]
    pairs, seen = [], set()
    for depth in range(DEPTH):
        shared = shared & same[:, 1 + 4 * depth : 5 + 4 * depth].all(axis=1)
        if depth == 0:
            near = np.flatnonzero(shared)
            pairs.append(np.stack([near, near + 1]))
            near = np.flatnonzero(shared[1:] & shared[:-1])
            pairs.append(np.stack([near, near + 2]))
            pairs.append(_closest(marks, shared))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], shared, [False])).astype(np.int8)))
        for first, last in edges.reshape(-1, 2).tolist():
            if last - first + 1 < CROWD or (first, last) in seen:
                continue
            seen.add((first, last))
            members = np.arange(first, last + 1)
            cell = marks[first : last + 1] + 256 * np.arange(HASHES)
            typical = first + int(np.bincount(cell.ravel(), minlength=256 * HASHES)[cell].sum(axis=1).argmax())
            pairs.append(np.stack([np.full(len(members), typical), members]))
    left, right = np.concatenate(pairs, axis=1)
    alike = np.concatenate(
        [(marks[left[i : i + BLOCK]] == marks[right[i : i + BLOCK]]).mean(axis=1) for i in range(0, len(left), BLOCK)] or [[]]
    )
    keep = np.flatnonzero((alike >= PLAUSIBLE) & (left != right))
    found = sorted({tuple(sorted((rows[a][1], rows[b][1]))) for a, b in zip(left[keep].tolist(), right[keep].tolist())})
    found = [p for p in found if p[0] != p[1]]
    return pa.RecordBatch.from_arrays(
        [pa.array([p[i] for p in found], pa.binary()) for i in (0, 1)], ["a", "b"]
    )


def _groups(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``(node, root)`` of the sets that have links, from the candidate pairs."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = wanted.join(sets.select("set_id", "doc_id", "text_hash"), "set_id")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    texts = docs.alias("d").join(wanted.alias("w"), same)
    full = texts.select("set_id", "text").mapInArrow(_full_set, "set_id binary, items binary")
    full = stored(full.groupBy("set_id").agg(F.first("items").alias("items")), "full")

    links = stored(_confirmed(pairs, full), "links")
    groups = connected_components(links)
    degree = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").count()
    centre = groups.join(degree, "node").groupBy("root").agg(F.max_by("node", F.struct("count", "node")).alias("centre"))
    centres = groups.join(centre, "root").select("node", "root", "centre")
    missed = pairs.union(pairs.select("b", "a")).join(centres.toDF("b", "root", "centre"), "b")
    missed = missed.join(groups.toDF("a", "own"), "a", "left").where("own is null or own != root")
    missed = missed.select("a", F.col("centre").alias("b")).distinct()
    return connected_components(_confirmed(missed, full).union(groups))


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    both = pairs.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")
    return both.mapInArrow(_similar, "a binary, b binary")


def _full_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each wanted set's items."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            found = []
            for set_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()), strict=True):
                items = shingles(text.as_py() or b"")
                if len(items) and _set_id(items) == set_id:
                    found.append((set_id, items.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], ["set_id", "items"]
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        keep = []
        for left, right in zip(columns["left"], columns["right"], strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
            if len(x) > len(y):
                x, y = y, x
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            common = int((y[at] == x).sum())
            keep.append(100 * common >= 75 * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([columns[c].filter(pa.array(keep, pa.bool_())) for c in "ab"], ["a", "b"])
