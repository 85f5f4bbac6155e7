"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters Python's str.isspace() accepts: the
# ASCII controls TAB..CR, the information separators 0x1C-0x1F, NEXT LINE,
# and every space, line and paragraph separator (no-break space, Ogham
# space, U+2000..U+200A, U+2028, U+2029, narrow no-break, medium
# mathematical and ideographic space). Spark's trim() only strips U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def utrim(col: Column) -> Column:
    """Strip Unicode white space from both ends (a character-set trim, no regex)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def norm_ip(col: Column) -> Column:
    """Canonical address text for matching: trimmed and lower-cased."""
    return F.lower(utrim(col))


def plural(n: Column, word: str) -> Column:
    """``"<n> <word>"`` with an ``s`` added when ``n`` is not 1."""
    return F.concat(n.cast("string"), F.lit(" " + word), F.when(n == 1, F.lit("")).otherwise(F.lit("s")))
