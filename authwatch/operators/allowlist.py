"""Allowlist entries, CIDR ranges and range matching.

Ranges are matched without expanding them: an address is masked once per
distinct prefix length and equi-joined on ``(prefix_len, lo)``. That is at
most 32 probes per distinct address, a hash join that scales with addresses
rather than with range sizes. Only ``expand_ranges`` enumerates addresses,
because that is its job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.ip import ipv4_number, ipv4_text, netmask_prefix, network_hi, network_lo
from authwatch.functions.text import norm_ip, utrim


def address_keys(df: DataFrame, column: str = "ip") -> DataFrame:
    """Add ``ip_num`` (IPv4 number or NULL) and ``ip_text`` (canonical dotted text)."""
    num = ipv4_number(F.col(column))
    return df.withColumn("ip_num", num).withColumn("ip_text", ipv4_text(F.col("ip_num")))


def _described(lo, prefix_len, description):
    network = F.concat(ipv4_text(lo), F.lit("/"), prefix_len.cast("string"))
    return F.coalesce(description, network)


def range_requests(cidr_requests: DataFrame) -> DataFrame:
    """Every request with its validity, effective prefix and bounds.

    Valid requests name an IPv4 address and a prefix 1-32 (NULL means 32).
    ``reject_reason`` is NULL for valid ones.
    """
    prefix = F.coalesce(F.col("prefix_len"), F.lit(32))
    num = ipv4_number(F.col("ip"))
    reason = F.when(num.isNull(), "not_ipv4").when((prefix < 1) | (prefix > 32), "bad_prefix")
    out = cidr_requests.withColumns({"_num": num, "_prefix": prefix.cast("int"), "reject_reason": reason})
    lo = network_lo(F.col("_num"), F.col("_prefix"))
    return out.withColumn("lo", F.when(F.col("reject_reason").isNull(), lo)).withColumn(
        "hi", network_hi(F.col("lo"), F.col("_prefix"))
    )


def allowlist_ranges(cidr_requests: DataFrame) -> DataFrame:
    """Inclusive bounds of each valid range request.

    Host bits are cleared; network and broadcast addresses are included. A
    NULL description becomes ``network/prefix``; an empty one stays empty.
    """
    ranges = range_requests(cidr_requests).filter(F.col("reject_reason").isNull())
    return ranges.select(
        "seq",
        "lo",
        "hi",
        F.col("_prefix").alias("prefix_len"),
        _described(F.col("lo"), F.col("_prefix"), F.col("description")).alias("description"),
        "added_at",
    )


def subnet_candidates(interfaces: DataFrame) -> DataFrame:
    """Interfaces with their reason for rejection (NULL when usable)."""
    prefix = netmask_prefix(F.col("netmask"))
    gateway_ok = F.col("gateway").isNotNull() & (utrim(F.col("gateway")) != "")
    reason = (
        F.when(~gateway_ok, "no_gateway")
        .when(ipv4_number(F.col("ip")).isNull(), "not_ipv4")
        .when(prefix.isNull(), "bad_netmask")
    )
    return interfaces.withColumns({"prefix_len": prefix, "reject_reason": reason, "ip_trim": utrim(F.col("ip"))})


def subnet_inventory(interfaces: DataFrame) -> DataFrame:
    """Local subnets of the fleet's gateway interfaces as range requests.

    One row per distinct (trimmed ip, prefix length), naming the smallest
    host that has it.
    """
    usable = subnet_candidates(interfaces).filter(F.col("reject_reason").isNull())
    return usable.groupBy(F.col("ip_trim").alias("ip"), "prefix_len").agg(F.min("host").alias("host"))


def build_ranges(cidr_requests: DataFrame, interfaces: DataFrame) -> DataFrame:
    """The allowlist range table from requests and fleet subnets.

    One row per distinct ``(lo, prefix_len)``: requests beat interfaces, then
    the smallest request ``seq``, then the smallest ip text.
    """
    requests = range_requests(cidr_requests).filter(F.col("reject_reason").isNull()).select(
        "lo",
        F.col("_prefix").alias("prefix_len"),
        F.lit("request").alias("source"),
        F.lit(0).alias("_rank"),
        F.col("seq"),
        utrim(F.col("ip")).alias("_ip"),
        "description",
        "added_at",
    )
    subnets = subnet_inventory(interfaces)
    subnets = subnets.select(
        network_lo(ipv4_number(F.col("ip")), F.col("prefix_len")).alias("lo"),
        "prefix_len",
        F.lit("interface").alias("source"),
        F.lit(1).alias("_rank"),
        F.lit(None).cast("long").alias("seq"),
        F.col("ip").alias("_ip"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("timestamp").alias("added_at"),
    )
    candidates = requests.unionByName(subnets)
    best = candidates.groupBy("lo", "prefix_len").agg(
        F.min_by(
            F.struct("source", "description", "added_at"),
            F.struct("_rank", F.coalesce(F.col("seq"), F.lit(0)), "_ip"),
        ).alias("w")
    )
    return best.select(
        "lo",
        network_hi(F.col("lo"), F.col("prefix_len")).alias("hi"),
        "prefix_len",
        F.col("w.source").alias("source"),
        _described(F.col("lo"), F.col("prefix_len"), F.col("w.description")).alias("description"),
        F.col("w.added_at").alias("added_at"),
    )


def rejected_build_inputs(cidr_requests: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Range requests and interfaces that ``build_ranges`` rejects, with the reason."""
    requests = range_requests(cidr_requests).filter(F.col("reject_reason").isNotNull()).select(
        F.lit("request").alias("source"),
        F.col("seq").cast("string").alias("ref"),
        "ip",
        F.col("prefix_len").cast("string").alias("detail"),
        "reject_reason",
    )
    subnets = subnet_candidates(interfaces).filter(F.col("reject_reason").isNotNull()).select(
        F.lit("interface").alias("source"),
        F.col("host").alias("ref"),
        "ip",
        F.col("netmask").alias("detail"),
        "reject_reason",
    )
    return requests.unionByName(subnets)


def expand_ranges(allowlist: DataFrame, cidr_requests: DataFrame) -> DataFrame:
    """Allowlist rows plus one row per address of every range not already listed.

    Each address takes the description of its covering range with the
    smallest ``seq``. The per-range sequence is exploded in blocks of 256
    addresses (two-level ``sequence``), so no single array holds a /8.
    """
    ranges = allowlist_ranges(cidr_requests)
    blocks = ranges.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("lo", 8), F.shiftright("hi", 8)))
    ).repartition("seq", "_block")
    start = F.greatest(F.col("lo"), F.shiftleft(F.col("_block"), 8))
    end = F.least(F.col("hi"), F.shiftleft(F.col("_block"), 8) + 255)
    addresses = blocks.select("seq", "description", F.explode(F.sequence(start, end)).alias("ip_num"))
    per_address = addresses.groupBy("ip_num").agg(F.min_by("description", "seq").alias("description"))
    listed = allowlist.select(norm_ip(F.col("ip")).alias("ip")).distinct()
    new = per_address.select(ipv4_text(F.col("ip_num")).alias("ip"), "description").join(listed, "ip", "left_anti")
    return allowlist.select("ip", "description").unionByName(new)


def range_matches(addresses: DataFrame, ranges: DataFrame, column: str = "ip") -> DataFrame:
    """Pairs (address row, covering range) by masked equi-join.

    ``addresses`` must carry ``column``; ``ranges`` carries ``lo`` and
    ``prefix_len`` plus any payload columns. Each address is probed once per
    prefix length present among the ranges.
    """
    lengths = ranges.select("prefix_len").distinct()
    keyed = addresses.withColumn("_num", ipv4_number(F.col(column))).filter(F.col("_num").isNotNull())
    probes = keyed.crossJoin(F.broadcast(lengths)).withColumn(
        "lo", network_lo(F.col("_num"), F.col("prefix_len"))
    )
    return probes.join(ranges, ["prefix_len", "lo"]).drop("_num")


def coverage(addresses: DataFrame, allowlist: DataFrame, cidr_requests: DataFrame) -> DataFrame:
    """Per distinct address (normalised text in ``ip``), how the allowlist covers it.

    Columns: ``ip``, ``exact_entry``, ``ranges``, ``always`` and
    ``covered_from`` (earliest effective time, NULL when always). Addresses
    that nothing covers are absent.
    """
    ips = addresses.select("ip").distinct()
    exact = (
        allowlist.select(norm_ip(F.col("ip")).alias("ip"))
        .distinct()
        .join(ips, "ip", "left_semi")
        .select("ip", F.lit(True).alias("exact"), F.lit(None).cast("timestamp").alias("added_at"), F.lit(0).alias("n_range"))
    )
    ranged = range_matches(ips, allowlist_ranges(cidr_requests).select("prefix_len", "lo", "added_at")).select(
        "ip", F.lit(False).alias("exact"), "added_at", F.lit(1).alias("n_range")
    )
    both = exact.unionByName(ranged)
    agg = both.groupBy("ip").agg(
        F.max("exact").alias("exact_entry"),
        F.sum("n_range").cast("long").alias("ranges"),
        F.max(F.col("added_at").isNull()).alias("always"),
        F.min("added_at").alias("_earliest"),
    )
    return agg.select(
        "ip", "exact_entry", "ranges", "always", F.when(~F.col("always"), F.col("_earliest")).alias("covered_from")
    )


def merge_ranges(cidr_requests: DataFrame) -> DataFrame:
    """Disjoint intervals covering the union of all valid ranges.

    Intervals that overlap or touch (``hi + 1 = next lo``) merge. A new
    interval starts where ``lo`` exceeds the running maximum of earlier
    ``hi`` plus one; the running maximum and the interval id are global
    window computations over the range table, which is configuration-sized.
    """
    ranges = allowlist_ranges(cidr_requests).select("lo", "hi")
    order = Window.orderBy("lo", "hi")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = ranges.withColumn("_reach", F.max("hi").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach") + 1), 1).otherwise(0)
    )
    grouped = marked.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("_group").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("ranges")
    )
    return merged.select("lo", "hi", (F.col("hi") - F.col("lo") + 1).alias("addresses"), "ranges")
