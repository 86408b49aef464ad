"""Network blocks, countries and the address-to-country and address-to-code
range indexes.

Blocks are CIDR networks tagged with a country id; country names come from a
separate table keyed by that id.  The country index joins the two on the id
read as an integer, so blocks with no usable id never enter the index and never
cut another block short.  The code index comes from a comma-separated lookup
file whose later lines win for equal starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgeo.functions.cidr import cidr_host_range, cidr_slot
from salesgeo.functions.parsing import address_key, field, parse_long, split_fields, strip_low_chars
from salesgeo.operators.ranges import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_BUCKET_BITS,
    SizedIndex,
    disjoint_ranges,
    range_lookup,
    range_lookup_aggregate,
)


def block_host_ranges(blocks: DataFrame) -> DataFrame:
    """Every block with the first and last host address keys of its network.

    Fails with the offending text when a network is not valid CIDR.
    """
    rng = cidr_host_range("network")
    return blocks.select("network", "geoname_id", rng["lo"].alias("lo"), rng["hi"].alias("hi"))


def blocks_with_country_id(blocks: DataFrame) -> DataFrame:
    """Blocks whose country id is an integer (and not -1), typed as BIGINT."""
    gid = parse_long("geoname_id")
    return blocks.select("network", gid.alias("geoname_id")).where(F.col("geoname_id").isNotNull())


def countries_by_id(countries: DataFrame) -> DataFrame:
    """Country rows whose id reads as an integer, with NULL names read as ''."""
    gid = parse_long("geoname_id")
    return countries.select(gid.alias("geoname_id"), F.coalesce("country_name", F.lit("")).alias("country_name")).where(
        F.col("geoname_id").isNotNull()
    )


def block_country_ranges(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Host ranges of blocks paired with country names on the integer id.

    An inner equi-join: a country listed twice doubles its blocks, and blocks
    whose id has no country vanish.  Both sides are reference data, so Spark
    picks the join strategy from their sizes.
    """
    rng = cidr_host_range("network")
    return blocks_with_country(blocks, countries).select(rng["lo"].alias("lo"), rng["hi"].alias("hi"), "country_name")


def blocks_with_country(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """``(network, country_name)`` of every block paired with a country on the integer id."""
    # The network is checked in the filter itself, so bad text fails even in a block without a country.
    checked = F.when(cidr_host_range("network")["lo"].isNotNull(), parse_long("geoname_id").isNotNull())
    typed = blocks.where(checked).select(parse_long("geoname_id").alias("geoname_id"), "network")
    return typed.join(countries_by_id(countries), "geoname_id").select("network", "country_name")


def lay_over(networks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Disjoint ``(lo, hi, label)``: each address goes to the smallest of ``networks`` around it.

    ``networks`` (``lo``, ``hi``, ``label``) are nested or apart, and come by ``lo``, the larger first.
    """
    around: list[tuple[int, str]] = []  # the networks that are open, the smallest last
    at = 0  # the first address not given yet

    def rows(found: list[tuple[int, int, str]]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=["lo", "hi", "label"])

    for batch in networks:
        found = []
        for lo, hi, label in zip(batch["lo"].tolist(), batch["hi"].tolist(), batch["label"].tolist()):
            while around and around[-1][0] < lo:
                end, name = around.pop()
                if at <= end:
                    found.append((at, end, name))
                    at = end + 1
            if around and at < lo:
                found.append((at, lo - 1, around[-1][1]))
            at = lo
            around.append((hi, label))
        if found:
            yield rows(found)
    found = []
    while around:
        end, name = around.pop()
        if at <= end:
            found.append((at, end, name))
            at = end + 1
    if found:
        yield rows(found)


def smallest_block_index(blocks: DataFrame, countries: DataFrame) -> SizedIndex:
    """The disjoint ``(lo, hi, label)`` index that gives an address the country of the smallest block around it.

    Blocks hold all their addresses here, the first and last included, and go on behind
    a block nested in them.  Of several names for one network the greatest in binary order holds.
    """
    slot = cidr_slot("network")
    named = blocks_with_country(blocks, countries).select(slot["prefix"].alias("_prefix"), slot["slot"].alias("_slot"), "country_name")
    named = named.groupBy("_prefix", "_slot").agg(F.max("country_name").alias("_name"))
    free = F.lit(32) - F.col("_prefix")
    first = F.call_function("shiftleft", F.col("_slot"), free)
    last = F.call_function("shiftleft", F.col("_slot") + 1, free) - 1
    # Networks are cut at the ends of /16 networks, so that each of these can be laid out by itself.
    bits = DEFAULT_BUCKET_BITS
    cut = named.select("_prefix", "_name", first.alias("_lo"), last.alias("_hi")).withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright("_lo", bits), F.shiftright("_hi", bits)))
    )
    start = F.shiftleft("_bucket", bits)
    cut = cut.select(
        "_bucket", "_prefix", F.greatest("_lo", start).alias("lo"), F.least("_hi", start + (1 << bits) - 1).alias("hi"), F.col("_name").alias("label")
    )
    ranges = cut.repartition("_bucket").sortWithinPartitions("lo", "_prefix").mapInPandas(lay_over, "lo bigint, hi bigint, label string")
    # A network adds its own range and the rest of the one around it; that one also starts anew in every bucket.
    return SizedIndex(ranges, 2 * blocks.count() + (1 << (32 - DEFAULT_BUCKET_BITS)))


def smallest_block_country(
    facts: DataFrame, blocks: DataFrame, countries: DataFrame, key: str = "ip", out: str = "containing"
) -> DataFrame:
    """Add column ``out``: the country of the smallest block that contains ``key``, NULL if none does."""
    return range_lookup(facts, key, smallest_block_index(blocks, countries), {"label": out})


def block_country_text_pairs(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Blocks paired with countries on the id compared as exact text."""
    c = countries.select("geoname_id", F.coalesce("country_name", F.lit("")).alias("country_name"))
    return blocks.select("geoname_id", "network").join(c, "geoname_id").select("geoname_id", "network", "country_name")


def country_range_index(
    blocks: DataFrame, countries: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """The disjoint ``(lo, hi, label)`` index resolving address keys to country names.

    For equal starts the widest range wins, then the greatest name in binary
    order; each range then ends one below the next start.
    """
    ranges = block_country_ranges(blocks, countries).select("lo", "hi", F.col("country_name").alias("label"))
    return disjoint_ranges(ranges, order=["hi", "label"], payload=["hi", "label"], bucket_bits=bucket_bits)


def resolve_country(
    facts: DataFrame,
    index: DataFrame | SizedIndex,
    key: str = "ip",
    out: str = "country",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add column ``out``: the country label of ``key``, NULL for a miss or NULL key."""
    return range_lookup(facts, key, index, {"label": out}, bucket_bits, broadcast_rows)


def country_aggregate(
    facts: DataFrame,
    index: DataFrame | SizedIndex,
    group: list[str],
    sums: dict[str, str],
    count: str | None = None,
    key: str = "ip",
    out: str = "country",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Sums and a row count per (resolved country ``out``, ``group``) of ``facts``."""
    return range_lookup_aggregate(facts, key, index, {"label": out}, group, sums, count, bucket_bits, broadcast_rows)


def code_aggregate(
    facts: DataFrame,
    index: DataFrame | SizedIndex,
    group: list[str],
    sums: dict[str, str],
    count: str | None = None,
    address: str = "ipaddr",
    out: str = "code",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Sums and a row count per (lookup code of the trimmed address, ``group``)."""
    keyed = facts.withColumn("_code_key", address_key(strip_low_chars(address)))
    return range_lookup_aggregate(keyed, "_code_key", index, {"code": out}, group, sums, count, bucket_bits, broadcast_rows)


def code_lookup_entries(code_lines: DataFrame) -> DataFrame:
    """Usable ``(line_no, network, code)`` entries of the lookup file.

    The header (line 1) and lines with fewer than six comma fields are skipped;
    network and code are trimmed of every character up to U+0020.
    """
    parts = split_fields("line", ",")
    rows = code_lines.where(F.col("line_no") != 1).withColumn("_p", parts).where(F.size("_p") >= 6)
    return rows.select(
        "line_no",
        strip_low_chars(field("_p", 1)).alias("network"),
        strip_low_chars(field("_p", 2)).alias("code"),
    )


def code_range_index(code_lines: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """The disjoint ``(lo, hi, code)`` index of the lookup file; later lines win."""
    entries = code_lookup_entries(code_lines)
    rng = cidr_host_range("network", carry=True)
    ranges = entries.select("line_no", rng["lo"].alias("lo"), rng["hi"].alias("hi"), "code")
    return disjoint_ranges(ranges, order=["line_no"], payload=["hi", "code"], bucket_bits=bucket_bits).select(
        "lo", "hi", "code"
    )


def lookup_code(
    facts: DataFrame,
    index: DataFrame | SizedIndex,
    address: str = "ipaddr",
    out: str = "code",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add the lookup code of the trimmed address text (NULL on a miss or bad text)."""
    keyed = facts.withColumn("_code_key", address_key(strip_low_chars(address)))
    return range_lookup(keyed, "_code_key", index, {"code": out}, bucket_bits, broadcast_rows).drop("_code_key")
