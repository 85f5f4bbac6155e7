"""IPv4 keys and CIDR arithmetic as long-integer column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authwatch.functions.text import utrim

_DOTTED = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"
FULL_MASK = 0xFFFFFFFF


def ipv4_number(col: Column) -> Column:
    """Number of a dotted IPv4 text, or NULL.

    Valid text is, after trimming, four dot-separated decimal numbers 0-255
    (leading zeros allowed). IPv6 and anything else gives NULL.
    """
    text = utrim(col)
    octets = [F.regexp_extract(text, _DOTTED, i).try_cast("long") for i in range(1, 5)]
    valid = text.rlike(_DOTTED)
    for octet in octets:
        valid = valid & octet.isNotNull() & (octet <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def ipv4_text(number: Column) -> Column:
    """Dotted text of an IPv4 number, without leading zeros."""
    parts = [F.shiftright(number, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when(number.isNotNull(), F.concat_ws(".", *parts))


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits.cast("int"))


def prefix_mask(prefix_len: Column) -> Column:
    """Network mask of a prefix length 1-32 as a number."""
    return _shl(F.lit(FULL_MASK).cast("long"), 32 - prefix_len).bitwiseAND(F.lit(FULL_MASK))


def network_lo(number: Column, prefix_len: Column) -> Column:
    """First address of the network: host bits cleared."""
    return number.bitwiseAND(prefix_mask(prefix_len))


def network_hi(lo: Column, prefix_len: Column) -> Column:
    """Last address of the network, inclusive."""
    return lo + _shl(F.lit(1).cast("long"), 32 - prefix_len) - 1


def netmask_prefix(mask: Column) -> Column:
    """Prefix length of a dotted netmask, or NULL if it is not contiguous ones.

    Valid masks are IPv4 text whose 32 bits are 1 to 32 ones followed by zeros.
    """
    number = ipv4_number(mask)
    ones = F.bit_count(number)
    contiguous = (ones >= 1) & (number == prefix_mask(ones.cast("int")))
    return F.when(number.isNotNull() & contiguous, ones.cast("int"))
