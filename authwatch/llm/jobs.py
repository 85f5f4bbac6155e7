"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, works on every row and whole text of its
table and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.config import work_dir
from authwatch.llm import exact_duplicates as exact
from authwatch.llm import mixing, quality
from authwatch.llm import near_duplicates as near
from authwatch.llm.line_templates import drop_recurring_lines
from authwatch.llm.main_text import extract_main_text
from authwatch.llm.packing import pack_documents
from authwatch.llm.resampling import resample
from authwatch.llm.sharding import place_in_shards
from authwatch.llm.simhash import fingerprint_groups
from authwatch.llm.storage import small_table, stored
from authwatch.llm.token_files import read_tokens, write_tokens
from authwatch.llm.tokens import tokenizer_path
from authwatch.llm.tool_calls import link
from authwatch.llm.words import text_of, word_count

#: What the help desk's tools take: an address and a user, or the call from whose result they go on.
LOOKUP = {
    "properties": {
        "ip": {"type": "string"}, "user": {"type": "string"}, "from_call": {"type": "integer"}, "limit": {"type": "integer"},
    },
    "anyOf": [{"required": ["ip", "user"]}, {"required": ["from_call"]}],
}
DESK_TOOLS = dict.fromkeys(
    ("check_allowlist", "find_client", "list_failures", "list_requests", "locate_address", "release_client"), LOOKUP
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = documents(spark, tables_dir).select(
        "doc_id", "source", mixing.members_key(F.array("source")).alias("members"),
        mixing.draw(0, F.col("doc_id"), F.col("text")).alias("draw"), word_count(text_of("text")).alias("size"),
    )
    docs = stored(docs.withColumn("draw", mixing.draw_apart("doc_id", "source", "size")), "sizes")
    plan = mixing.plan_mix(docs, mixing.weigh_sources)
    sizes = {tuple(r[0]): r[1] for r in docs.groupBy(F.array("source")).agg(F.sum("size")).collect()}
    targets = mixing.weigh_sources(sizes)
    own = small_table(
        spark, [(s, sizes[(s,)], targets[s]) for s in targets], "source string, source_size long, target double"
    )
    mixed = docs.join(plan, "members").alias("d").join(own.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * mixing.copies()).alias("taken"), "d.source",
        mixing.copies().alias("copies"),
    )


def linked_tool_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and results of the help desk's chats, linked, ordered and validated.

    Tool names count without case and surrounding space.
    """
    messages = spark.read.parquet(f"{tables_dir.rstrip('/')}/tool_conversations.parquet")
    calls = messages.where("role = 'assistant'").select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    calls = calls.where("call is not null").select(
        "conv_id", "call.call_id", "turn", "place", F.lower(F.trim("call.name")).alias("name"), "call.arguments"
    )
    results = messages.where("role = 'tool'").select("conv_id", "call_id", "turn", F.col("text").alias("content"))
    earlier = F.try_variant_get(F.try_parse_json("arguments"), "$.from_call", "long")
    return link(calls, results, DESK_TOOLS, F.array_compact(F.array(earlier)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality.judge(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near.near_duplicates(documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read each back by its key."""
    docs = documents(spark, tables_dir)
    folder = work_dir(spark, "tokens")
    write_tokens(docs, folder, tokenizer_path())
    return read_tokens(spark, folder, docs.select("doc_id").distinct())


def shard_placement(spark: SparkSession, tables_dir: str, shards: int = 64) -> DataFrame:
    """The shard of each document, among ``shards`` equal ones."""
    placed = place_in_shards(documents(spark, tables_dir), [f"shard-{i:04d}" for i in range(shards)])
    return placed.select("doc_id", "slot", "shard")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of each piece of each document."""
    return pack_documents(documents(spark, tables_dir), tokenizer_path())


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts for each document; the one with the largest id stays."""
    return exact.exact_duplicates(documents(spark, tables_dir))


def line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that recur across documents."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_recurring_lines(docs)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))


def target_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the language of the benchmark texts."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return resample(documents(spark, tables_dir), target)


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and its group of documents with nearly the same one."""
    return fingerprint_groups(documents(spark, tables_dir))
