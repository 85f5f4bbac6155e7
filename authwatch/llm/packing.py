"""Packing documents into training sequences, shortest pack first.

Documents are cut into pieces that fit a sequence. A histogram of piece lengths,
with as many rows as a sequence has places, is packed instead of the pieces:
from the longest length down, all pieces of a length go to the packs that are
shortest so far and have room. What comes out are runs: the pieces of one length
with ranks r, r+1, ... go to sequences s, s+1, ... at one offset. Each piece then
finds its run by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.config import ship_code
from authwatch.llm.storage import small_table, stored
from authwatch.llm.tokens import Encoder

CAPACITY = 2048
END_ID = 1
RUN_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def pack_lengths(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first_rank, last_rank, first_sequence, offset)`` for a histogram of lengths.

    New packs are opened only when none has room, and no more than the pieces of
    that length can fill. The number of runs depends on the capacity (below
    20,000 for 2048), not on the number of pieces.
    """
    packs: list[tuple[int, int, int]] = []  # filled places, first sequence, number of sequences
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if not packs or packs[0][0] + length > capacity:
                number = -(-left // (capacity // length))
                heapq.heappush(packs, (0, sequences, number))
                sequences += number
            filled, first, number = heapq.heappop(packs)
            taken = min(number, left)
            if number > taken:
                heapq.heappush(packs, (filled, first + taken, number - taken))
            heapq.heappush(packs, (filled + length, first, taken))
            runs.append((length, rank, rank + taken - 1, first, filled))
            rank += taken
            left -= taken
    return runs


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``,
    and with ``with_ids`` the piece's ids as little-endian unsigned 32-bit numbers.
    A document is its text's ids and ``end_id``; a null text has ``end_id`` alone.
    Pieces in a sequence leave no gaps. Repeated rows are packed each by itself.
    Other columns are ignored; an empty input gives an empty result.
    """
    ship_code()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "task int, place long" + ", ids binary" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = Encoder.of(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows, owner = [], []
                for i, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        n = len(piece) // 4
                        rows.append((at // 4, n, zlib.crc32(piece), len(ids) // 4, task, int(seen[n]), piece))
                        owner.append(i)
                        seen[n] += 1
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64()] + [pa.binary()] * with_ids
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=False))],
                    [f.split()[0] for f in schema.split(", ")],
                )

    pieces = stored(docs.mapInArrow(cut, schema), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("earlier", F.coalesce(F.sum("number").over(earlier), F.lit(0))), "lengths")
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("number")).collect()}
    runs = small_table(docs.sparkSession, pack_lengths(histogram, capacity), RUN_SCHEMA)
    ranked = pieces.join(counts.select("length", "task", "earlier"), ["length", "task"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("place"))
    placed = ranked.join(F.broadcast(runs), "length").where("rank between first_rank and last_rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *["ids"] * with_ids,
    )
