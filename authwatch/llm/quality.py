"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: lengths, and the ratios of symbols, stop
words and lines. The measures and rules are column expressions only, so that a
scan judges each document where it is read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.words import BLANKS, SHINGLE, text_of, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it not of on or that the this to was with "
    "au avec dans de des du elle en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "con del el es las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """A text passes if its measure lies within the bounds, or if it has fewer words than ``from_words``."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", 2.5, 12.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.08, from_words=50),
    Rule("repeated_line_share", high=0.3),
    Rule("bullet_line_share", high=0.9, from_words=20),
    Rule("ellipsis_line_share", high=0.3),
)
MIN_WORDS = 10
#: Percent of words in repeated windows above which a text fails outright.
MAX_REPEATED = 20


def _removed(text: Column, chars: str) -> Column:
    """Characters of ``text`` that are among ``chars``."""
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def _stop_forms() -> list[str]:
    forms = {w for word in STOP_WORDS for w in (word, word.capitalize())}
    return sorted(forms | {w + mark for w in forms for mark in ",."})


def _repeat_words(ordered: Column) -> Column:
    """Words covered by five-word windows found twice or more, from the windows sorted by hash.

    Sorted windows with the same hash stand together; the places of those with an
    equal neighbour are put in order, and each covers what the one before left.
    """
    twins = F.filter(
        ordered,
        lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"]),
    )
    places = F.array_sort(F.transform(twins, lambda w: w["at"]))
    start = F.struct(F.lit(-SHINGLE).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(
        places, start,
        lambda s, at: F.struct(at.alias("last"), (s["covered"] + F.least(F.lit(SHINGLE), at - s["last"])).alias("covered")),
        lambda s: s["covered"],
    )


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_m`` of all measures of the whole text; null counts as empty."""
    text = text_of(text_col)
    token = F.col("_words")
    first = F.sequence(F.lit(0), F.size(token) - SHINGLE)
    windows = F.when(
        F.size(token) >= SHINGLE, F.transform(first, lambda i: F.xxhash64(*(F.get(token, i + k) for k in range(SHINGLE))))
    )
    rows = docs.withColumn("_words", words(text)).withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    at = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    rows = rows.withColumn("_ordered", F.when(repeats, F.array_sort(at)))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))

    n_words, n_lines = F.size("_words"), F.size("_lines")
    per_word, per_line = F.greatest(n_words, F.lit(1)), F.greatest(n_lines, F.lit(1))
    word_chars = F.char_length(text) - _removed(text, BLANKS)
    n_symbols = _removed(text, SYMBOLS)
    n_dup_lines = n_lines - F.size(F.array_distinct("_lines"))
    stop = F.size(F.filter("_words", lambda w: w.isin(_stop_forms())))
    matching = lambda pattern: F.size(F.filter("_lines", lambda line: line.rlike(pattern)))
    found = {
        "n_words": n_words.cast("long"),
        "word_chars": word_chars.cast("long"),
        "n_symbols": n_symbols.cast("long"),
        "n_dup_lines": n_dup_lines.cast("long"),
        "n_repeat_words": F.coalesce(_repeat_words(F.col("_ordered")), F.lit(0)).cast("long"),
        "mean_word_chars": word_chars / per_word,
        "symbols_per_word": n_symbols / per_word,
        "stop_word_share": stop / per_word,
        "repeated_line_share": n_dup_lines / per_line,
        "bullet_line_share": matching(r"^\s*[-*•]") / per_line,
        "ellipsis_line_share": matching(r"(\.\.\.|…)\s*$") / per_line,
    }
    return rows.select(*docs.columns, F.struct(*(c.alias(n) for n, c in found.items())).alias("_m"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole table of rules, over the struct ``_m``."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col("_m")[rule.measure]
        within = F.lit(True)
        if rule.low is not None:
            within = within & (value >= rule.low)
        if rule.high is not None:
            within = within & (value <= rule.high)
        verdict = verdict & (within | (F.col("_m.n_words") < rule.from_words))
    return verdict


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    A text fails outright with fewer than ten words, or if more than a fifth of
    them lie in five-word windows that the text has twice or more; other texts are
    kept if they pass all rules. Every row is judged by itself, repeated ones
    alike. Columns of ``docs`` with the names of the result are replaced.
    """
    m = F.col("_m")
    base = {n: m[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])
    # The partition id, always true here, keeps Spark from moving a filter on the verdict below the
    # measures, where it would compute them anew for each word.
    kept = ~failed & passes(rules) & (F.spark_partition_id() >= 0)
    new = base | {"base_failed": failed, "kept": kept}
    old = [c for c in docs.columns if c not in new]
    return measures(docs, text_col).select(*old, *(c.alias(n) for n, c in new.items()))
