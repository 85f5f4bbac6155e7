"""Token ids in binary files with constant-time access by document key.

Each shard is two files. ``<name>.ids`` holds the raw ids of its documents in
ascending key order, as little-endian unsigned numbers of 16 bits, or of 32 if the
vocabulary needs them. ``<name>.index``
holds a minimal perfect hash of its distinct keys: bit arrays, one per level, in
which each key owns one bit, whose rank is the key's slot. A slot has a
fingerprint of its key, the first of its documents and their number; keys are
not stored. ``manifest`` is a Parquet table of the shards that were completed,
so files that a lost or repeated task left behind are never read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.config import ship_code
from authwatch.llm.tokens import Encoder

END_ID = 2
#: The key under which documents without an id are filed.
NO_KEY = -(2**63)
MANIFEST = "task int, name string, first_key long, last_key long, docs long, tokens long"


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of n distinct keys to its own slot from 0 to n - 1.

    Each level has 1.5 bits for a key that is still without one; a key owns the
    bit to which it alone hashes, and the others go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ends = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits) - 1 + end for bits, end in zip(levels, ends[:-1], strict=True)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            at = _hash(keys, len(levels) + 1) % np.uint64(max(8, 3 * len(keys) // 2))
            bits = np.bincount(at.astype(np.int64), minlength=max(8, 3 * len(keys) // 2)) == 1
            levels.append(bits)
            keys = keys[~bits[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1, or some slot, for a key that isn't in the set."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = _hash(keys[open_], level + 1) % np.uint64(len(bits))
            hit = bits[at]
            found[open_[hit]] = ranks[at[hit]]
            open_ = open_[~hit]
        return found


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 0) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Keyed access to one shard's documents."""

    def __init__(self, folder: str, name: str):
        self.files, root = FileSystem.from_uri(folder)
        self.path = f"{root}/{name}"
        with self.files.open_input_file(f"{self.path}.index") as f, np.load(io.BytesIO(f.read())) as arrays:
            self.marks, self.first, self.number, self.ends = (arrays[k] for k in ("marks", "first", "number", "ends"))
            sizes, self.width = arrays["level_sizes"], int(arrays["width"])
            self.hash = PerfectHash([
                np.unpackbits(arrays[f"level{i}"], count=int(n)).astype(bool) for i, n in enumerate(sizes)
            ])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(key's position in keys, document)`` for each document of each key, in file order."""
        slots = self.hash.slots(keys)
        known = np.flatnonzero(slots >= 0)
        known = known[self.marks[slots[known]] == _fingerprint(keys[known])]
        slots = slots[known]
        number = self.number[slots].astype(np.int64)
        inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        documents = np.repeat(self.first[slots].astype(np.int64), number) + inner
        order = np.argsort(documents, kind="stable")
        return np.repeat(known, number)[order], documents[order]

    def read(self, documents: np.ndarray) -> Iterator[bytes]:
        """The ids of documents in file order as 32-bit numbers, read ahead in large blocks."""
        at, width = 0, self.width
        with self.files.open_input_stream(f"{self.path}.ids", buffer_size=1 << 20) as f:
            for d in documents.tolist():
                start, end = (int(self.ends[d - 1]) if d else 0), int(self.ends[d])
                while at < start:
                    at += len(f.read(width * min(start - at, 1 << 18))) // width
                yield np.frombuffer(f.read(width * (end - start)), f"<u{width}").astype("<u4").tobytes()
                at = end


def _save_index(files: FileSystem, path: str, keys: np.ndarray, ends: np.ndarray, width: int) -> None:
    distinct, first, number = np.unique(keys, return_index=True, return_counts=True)
    perfect = PerfectHash.build(distinct)
    slots = perfect.slots(distinct)
    out = {"ends": ends, "width": np.array(width), "level_sizes": np.array([len(b) for b in perfect.levels])}
    for name, values in (("marks", _fingerprint(distinct)), ("first", first.astype(np.uint32)), ("number", number.astype(np.uint32))):
        out[name] = np.empty_like(values)
        out[name][slots] = values
    out |= {f"level{i}": np.packbits(bits) for i, bits in enumerate(perfect.levels)}
    np.savez(data := io.BytesIO(), **out)
    with files.open_output_stream(f"{path}.index") as f:
        f.write(data.getbuffer())


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the shards and the manifest to ``folder``.

    ``folder`` is a new folder in a store that all executors reach. Ids are whole
    numbers; a null id is filed under the lowest key, a null text counts as empty.
    Documents that share an id stand together, in the order of a hash of their
    texts, so that even an id with very many documents spreads over shards.
    """
    ship_code()
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        task, encoder = TaskContext.get().partitionId(), Encoder.of(tokenizer)
        name = f"shard-{task:05d}-{uuid.uuid4().hex}"
        width = 2 if max(end_id + 1, encoder.tokenizer.get_vocab_size()) <= 1 << 16 else 4
        keys, ends, end, total, out = array("q"), array("q"), np.array([end_id], "<u4").tobytes(), 0, None
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                keys.extend(NO_KEY if k is None else k for k in part.column(0).to_pylist())
                out = out or files.open_output_stream(f"{root}/{name}.ids")
                for ids in encoder.encode([t or "" for t in part.column(1).to_pylist()]):
                    out.write(np.frombuffer(ids + end, "<u4").astype(f"<u{width}").tobytes())
                    total += len(ids) // 4 + 1
                    ends.append(total)
        if out:
            out.close()
            _save_index(files, f"{root}/{name}", np.frombuffer(keys, np.int64), np.frombuffer(ends, np.int64), width)
            row = [task, name, keys[0], keys[-1], len(keys), total]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(row, (pa.int32(), pa.string(), *[pa.int64()] * 4), strict=True)],
                [c.split()[0] for c in MANIFEST.split(", ")],
            )

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents of the wanted keys: ``doc_id, start, n_tokens, ids_crc32``.

    ``keys`` has one column of distinct document ids. ``start`` counts the ids of
    all documents before it in the whole folder, ``ids_crc32`` is the checksum of
    its ids with the end id. A key that the files lack gives no row.
    """
    ship_code()
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # One row per shard, in the order of their keys. Shards meet only in a key that both have.
    shards = shards.orderBy("task").select("name", "base", "first_key", "last_key").toArrow().combine_chunks()
    first, last = (shards[c].to_numpy() for c in ("first_key", "last_key"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            start = np.searchsorted(last, wanted)
            number = np.searchsorted(first, wanted, "right") - start
            place = np.repeat(start, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            found = shards.select(["name", "base"]).take(pa.array(place)).combine_chunks()
            columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in found.columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.repeat(wanted, number))], ["name", "base", "key"])

    wanted = keys.select(F.coalesce(F.col(keys.columns[0]).cast("long"), F.lit(NO_KEY)).alias("key"))
    located = wanted.mapInArrow(locate, "name string, base long, key long")
    located = located.repartition("name").sortWithinPartitions("name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if held and end > start and held[0].column(0)[0].as_py() != names[start]:
                    yield from documents(held)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from documents(held)

    def documents(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The wanted documents of one shard."""
        shard, base = Shard(folder, parts[0].column(0)[0].as_py()), parts[0].column(1)[0].as_py()
        wanted = np.concatenate([p.column(2).to_numpy() for p in parts])
        at, found = shard.find(wanted)
        sums = np.fromiter((zlib.crc32(ids) for ids in shard.read(found)), np.int64, len(found))
        ends, ids = shard.ends[found], wanted[at]
        starts = np.where(found > 0, shard.ends[found - 1], 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64(), mask=ids == NO_KEY), pa.array(base + starts), pa.array(ends - starts), pa.array(sums)],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )

    return located.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
