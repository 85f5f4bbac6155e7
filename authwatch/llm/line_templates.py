"""Line deduplication by a log-template tree.

Lines such as notices and licences recur with small changes: a date, a name, a
number. A tree of fixed depth sorts lines by their number of words and then by
their first four words, digits left out. In each leaf,
the most common word of each place makes up the leaf's template; lines that
agree with it in most places are its instances, and any other line of the leaf
is a template of its own. A template that recurs across documents is dropped
from all of them but the first; the longer it is, the fewer documents that takes.
Copies of a document count as that document: what only they share stays for
document deduplication, and they lose the same notices as the original. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.components import connected_components
from authwatch.llm.storage import stored
from authwatch.llm.words import BLANKS

#: Documents in which a short line recurs.
MIN_DOCUMENTS = 5
#: Words that a line has in all its documents together from which it recurs in fewer, two at least.
RECURRING_WORDS = 100
MIN_WORDS = 5
#: Bits of the map that marks busy leaves.
MAP_BITS = 1 << 27
LEADING = 4
#: Share of places in which an instance agrees with its template.
SIMILARITY = 0.7
#: Share of the words of two documents, taken together, that common lines hold if one is a copy of the other.
COPIED = 0.75


def _needed(n_words: Column, min_documents: int) -> Column:
    """Documents that make a line of so many words a recurring one."""
    fewest = F.greatest(F.ceil(RECURRING_WORDS / n_words), F.lit(2))
    return F.least(fewest, F.lit(min_documents))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, total, place, line, n_words, leaf`` of every line that is long enough.

    The leaf needs no list of words: their number is that of the spaces, and the
    first words are what stands before the fourth space.
    """
    total = F.length("text") - F.length(F.translate("text", " \n", "")) + 1
    # What stands beside an explode is computed again for each of its rows, so whole texts are counted before it.
    lines = docs.withColumn("total", total)
    lines = lines.select("doc_id", "text_hash", "total", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(BLANKS)))
    # ``total`` counts the whole text's words in the same way.
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    leading = F.translate(F.substring_index("line", " ", LEADING), "0123456789", "")
    lines = lines.where(spaces >= MIN_WORDS - 1)
    return lines.withColumn("n_words", spaces + 1).withColumn("leaf", F.xxhash64(spaces, leading))


def _marked(lines: DataFrame, busy: DataFrame) -> DataFrame:
    """The lines in ``busy`` leaves and few others, so that most lines need not move to be told apart.

    The leaves set bits of a map of 16 MB at most. Where they are so many that they fill it, more
    lines pass.
    """
    slot = F.pmod("leaf", F.lit(MAP_BITS))
    bits = busy.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bit = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = lines.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "part")
    return found.where(F.call_function("shiftright", byte, bit % 8) % 2 == 1).drop("part", "bits")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, text_hash, places``: the lines to drop, per document.

    ``docs`` has ``doc_id, text, text_hash``. Documents of equal text count as one.
    """
    lines = _lines(docs)
    busy = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.max("n_words").alias("n_words"))
    busy = busy.where(F.col("n") >= _needed(F.col("n_words"), min_documents)).select("leaf")
    busy = stored(busy, "leaves")
    lines = _marked(lines, busy).join(busy, "leaf").withColumn("tokens", F.split("line", " ")).drop("line")
    lines = stored(lines, "lines")

    # Of equally common words those of one line win, so that two lines never make a template between them.
    common = (
        lines.withColumn("variant", F.xxhash64("tokens"))
        .select("leaf", "variant", F.posexplode("tokens").alias("at", "token"))
        .groupBy("leaf", "at", "token").agg(F.count("*").alias("n"), F.min("variant").alias("variant"))
        .groupBy("leaf", "at").agg(F.max(F.struct("n", "variant", "token"))["token"].alias("token"))
        .groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("at", "token")))["token"].alias("template"))
    )
    agrees = F.zip_with("tokens", "template", lambda a, b: F.when(a == b, 1).otherwise(0))
    agreeing = F.aggregate(agrees, F.lit(0), lambda total, x: total + x)
    lines = lines.join(common, "leaf").select(
        "doc_id", "text_hash", "total", "place", "leaf", "n_words",
        F.when(agreeing >= SIMILARITY * F.size("tokens"), 0).otherwise(F.xxhash64("tokens")).alias("variant"),
    )
    lines = stored(lines, "templates")

    held = lines.groupBy("text_hash", "leaf", "variant", "place").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.max("total").alias("total")
    )
    held = held.groupBy("text_hash", "leaf", "variant").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.max("total").alias("total"),
        F.sum("n_words").alias("words"),
    )
    held = stored(held, "held")
    copies = stored(_copies(held), "copies")

    # A line stays where it is first, in an original rather than in a copy, which may be dropped later.
    grouped = held.join(copies, "text_hash", "left").withColumn("root", F.coalesce("root", "text_hash"))
    rank = F.struct(F.coalesce("copy", F.lit(False)).alias("copy"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "root")
    owners = grouped.groupBy("leaf", "variant", "root").agg(F.min(rank).alias("rank"), F.max("n_words").alias("n_words"))
    owners = owners.groupBy("leaf", "variant").agg(
        F.count("*").alias("documents"), F.max("n_words").alias("n_words"), F.min("rank")["root"].alias("owner")
    )
    owners = owners.where((F.col("documents") > 1) & (F.col("documents") >= _needed(F.col("n_words"), min_documents)))
    dropped = lines.join(owners.select("leaf", "variant", "owner"), ["leaf", "variant"]).join(copies, "text_hash", "left")
    dropped = dropped.where(F.coalesce("root", "text_hash") != F.col("owner"))
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))


def _copies(held: DataFrame) -> DataFrame:
    """``text_hash, root, copy`` of the texts that are copies or have some; ``root`` names the group.

    Each text is held against the one that was first with most of its lines.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = held.groupBy("leaf", "variant").agg(F.count("*").alias("n"), F.min(order)["text_hash"].alias("first"))
    shared = held.join(firsts.where("n > 1"), ["leaf", "variant"]).where("text_hash != first")
    shared = shared.groupBy("text_hash", "first").agg(F.sum("words").alias("words"))
    pairs = shared.groupBy("text_hash").agg(F.max(F.struct("words", "first"))["first"].alias("first"))
    other = held.select(
        F.col("text_hash").alias("first"), "leaf", "variant", F.col("words").alias("first_words"), F.col("total").alias("first_total")
    )
    both = held.join(pairs, "text_hash").join(other, ["first", "leaf", "variant"]).groupBy("text_hash", "first").agg(
        F.sum(F.least("words", "first_words")).alias("common"), F.max(F.col("total") + F.col("first_total")).alias("total")
    )
    links = stored(both.where(F.col("common") >= COPIED * (F.col("total") - F.col("common"))).select("text_hash", "first"), "links")
    groups = connected_components(links.toDF("a", "b")).toDF("text_hash", "root")
    return groups.join(links.select("text_hash", F.lit(True).alias("copy")), "text_hash", "left")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines cut from the text, and ``n_dropped_lines``.

    All rows and other columns stay; a column of that name is replaced. A text
    without recurring lines is unchanged, null included. Repeated rows lose the
    same lines. Lines of fewer than five words are never dropped.
    """
    text_hash = F.xxhash64(F.col(text_col))
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), text_hash.alias("text_hash"))
    found = recurring_lines(slim.where("text is not null"), min_documents)
    found = found.select(F.struct("doc_id", "text_hash").alias("_key"), F.col("places").alias("_places"))
    joined = docs.withColumn("_key", F.struct(F.col(id_col).alias("doc_id"), text_hash.alias("text_hash")))
    joined = joined.join(found, "_key", "left")
    cut = F.col("_places").isNotNull()
    left = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains(F.col("_places"), at))
    number = F.when(cut, F.size("_places")).otherwise(0)
    return joined.select(
        *[F.when(cut, F.concat_ws("\n", left)).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c)
          for c in docs.columns if c != "n_dropped_lines"],
        number.alias("n_dropped_lines"),
    )
