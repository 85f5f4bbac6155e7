"""From raw documents to packed training sequences.

The stages run in order, each on all that the one before kept. Between stages the
documents are written to the shared checkpoint folder and read again, so that a
lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm import mixing, quality
from authwatch.llm.jobs import documents
from authwatch.llm.line_templates import drop_recurring_lines
from authwatch.llm.near_duplicates import one_per_group
from authwatch.llm.packing import pack_documents
from authwatch.llm.storage import stored
from authwatch.llm.tokens import tokenizer_path
from authwatch.llm.words import text_of, word_count


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge(docs.withColumn("_row", F.struct(*docs.columns)))
    return judged.where("kept").select("_row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; ``n_chars`` follows the text."""
    cut = drop_recurring_lines(docs)
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return one_per_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; repetitions are rows of their own."""
    drawn = docs.select(
        F.struct(*docs.columns).alias("row"), mixing.members_key(F.array("source")).alias("members"),
        mixing.draw(0, F.col("doc_id"), F.col("text")).alias("draw"),
    )
    sized = drawn.select("members", "draw", word_count(text_of("row.text")).alias("size"))
    chosen = drawn.join(mixing.plan_mix(stored(sized, "sizes"), mixing.weigh_sources), "members")
    chosen = chosen.withColumn("copies", mixing.copies()).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and offset of each piece of each document."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
