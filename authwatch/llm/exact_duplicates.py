"""Exact deduplication over an extendible-hash index of texts.

Texts lie in buckets named by the leading bits of their hash. A directory holds how
many bits a bucket needs: it doubles until no bucket has more entries than fit, and
each bucket stays as shallow as it can. Within a bucket, texts with the same hash are
compared byte for byte, and equal ones collapse to one entry, which names the row that
stays. The index is a folder of Parquet files, one sub-folder for each bucket, so that a
lookup opens one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.config import work_dir
from authwatch.llm.storage import stored
from authwatch.llm.words import text_of

#: Entries that a bucket holds at most before it splits.
BUCKET_ROWS = 100_000
#: Bits of the hash above the sign bit that the directory may use.
MAX_DEPTH = 30


def _cell(depth: int):
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write the index of ``docs`` to ``path`` and return it.

    One row per distinct text: ``hash, text_sha256, keep_id`` (the largest id),
    ``group_size, bucket``. A null text counts as empty.

    The directory comes first, from the hashes alone. Each text then goes to its
    bucket, where texts with the same hash form a chain and are compared byte for byte.
    Copies are counted before they are moved, so a text with very many fills no task.
    """
    text = text_of(F.col(text_col).cast("string"))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("hash", F.xxhash64("text"))
    hashes = stored(rows.select("hash").distinct(), "text-hashes")
    directory, depth = _directory(hashes, bucket_rows)
    filed = rows.withColumn("cell", _cell(depth)).join(stored(directory, "directory"), "cell")
    entries = filed.groupBy("bucket", "hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = entries.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", "bucket")
    entries.repartition("bucket").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(entries.schema).parquet(path)


def _directory(hashes: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """``(cell, bucket)`` for each used cell of the deepest level, and that level's depth.

    Two bits more than an even spread needs leave room for uneven ones.
    """
    rows = hashes.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, rows / bucket_rows)))) + 2)
    cells = hashes.groupBy(_cell(depth).alias("cell")).agg(F.count("*").alias("rows"))
    levels = cells.select("cell", "rows", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {depth} - bits)"))
    fits = levels.groupBy("bits", "prefix").agg(F.sum("rows").alias("all_rows"))
    fits = levels.join(fits, ["bits", "prefix"]).where((F.col("all_rows") <= bucket_rows) | (F.col("bits") == depth))
    bucket = F.min(F.struct("bits", "prefix")).alias("at")
    named = F.concat_ws("_", F.col("at.bits"), F.col("at.prefix")).alias("bucket")
    return fits.groupBy("cell").agg(bucket).select("cell", named), depth


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays; null ids come last. Where
    rows repeat, id and text alike, one of them stays. A null text equals an
    empty one. Other columns are ignored; an empty input gives an empty result.
    """
    index = build_index(docs, work_dir(docs.sparkSession, "text-index"), id_col, text_col, bucket_rows)
    text = text_of(F.col(text_col).cast("string"))
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))
        .groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    )
    found = rows.join(index.select("text_sha256", "keep_id", "group_size"), "text_sha256")
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
