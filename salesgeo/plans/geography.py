"""Reference-data jobs: block ranges, country pairing, the range indexes and
the diagnostics that explain what the country index keeps or drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.functions.cidr import network_text, range_networks
from salesgeo.functions.parsing import parse_long
from salesgeo.operators import geo
from salesgeo.operators.ranges import DEFAULT_BUCKET_BITS, SizedIndex, merge_touching
from salesgeo.sources.tables import DeliveredFiles, SalesTables, open_tables


def country_index_of(tables: SalesTables, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    return geo.country_range_index(tables.network_blocks, tables.country_names, bucket_bits)


def code_index_of(tables: SalesTables, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    return geo.code_range_index(tables.code_lookup_lines, bucket_bits)


def country_lookup_of(tables: SalesTables | DeliveredFiles) -> SizedIndex:
    """The country index for lookups; it holds one range per block at most."""
    return SizedIndex(country_index_of(tables), tables.network_blocks.count())


def code_lookup_of(tables: SalesTables) -> SizedIndex:
    """The code index for lookups; it holds one range per line of the lookup file at most."""
    return SizedIndex(code_index_of(tables), tables.code_lookup_lines.count())


def block_host_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every block with the first and last host keys of its CIDR network."""
    return geo.block_host_ranges(open_tables(spark, folder).network_blocks)


def blocks_with_country_id(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose country id is numeric, typed as BIGINT."""
    return geo.blocks_with_country_id(open_tables(spark, folder).network_blocks)


def block_country_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Block host ranges paired with country names on the integer id."""
    t = open_tables(spark, folder)
    return geo.block_country_ranges(t.network_blocks, t.country_names)


def block_country_ranges_text_key(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks paired with countries on the id compared as exact text."""
    t = open_tables(spark, folder)
    return geo.block_country_text_pairs(t.network_blocks, t.country_names)


def disjoint_country_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The non-overlapping ``(lo, hi, label)`` address-to-country index."""
    return country_index_of(open_tables(spark, folder))


def disjoint_code_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The non-overlapping ``(lo, hi, code)`` index of the lookup file."""
    return code_index_of(open_tables(spark, folder))


def country_networks(spark: SparkSession, folder: str) -> DataFrame:
    """The addresses of each country as the fewest possible networks, for firewalls and routers."""
    ranges = merge_touching(country_index_of(open_tables(spark, folder)), ["label"])
    networks = ranges.select("label", F.explode(range_networks("lo", "hi")).alias("n"))
    return networks.select(network_text("n.start", "n.prefix").alias("network"), F.col("label").alias("country"))


def code_lookup_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Usable network and code entries of the lookup file."""
    return geo.code_lookup_entries(open_tables(spark, folder).code_lookup_lines)


def shadowed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Country ranges the index drops (another row won their start) or clips."""
    t = open_tables(spark, folder)
    ranges = geo.block_country_ranges(t.network_blocks, t.country_names).select(
        "lo", "hi", F.col("country_name").alias("label")
    )
    distinct = ranges.distinct()
    index = country_index_of(t).select("lo", F.col("hi").alias("new_hi"), F.col("label").alias("_kept_label"))
    # The kept row of a start is the one with the greatest (hi, label); find it
    # again per start so the comparison does not depend on the clipped hi.
    winners = distinct.groupBy("lo").agg(F.max(F.struct("hi", "label")).alias("_w"))
    marked = distinct.join(winners, "lo").join(index, "lo")
    kept = (F.col("hi") == F.col("_w.hi")) & (F.col("label") == F.col("_w.label"))
    status = F.when(~kept, F.lit("dropped")).when(F.col("new_hi") < F.col("hi"), F.lit("clipped"))
    return (
        marked.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("lo", "hi", "label", "status", F.when(F.col("status") == "clipped", F.col("new_hi")).alias("new_hi"))
    )


def blocks_without_country(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks that cannot give the index a country: no usable id, or an unknown one."""
    t = open_tables(spark, folder)
    blocks = t.network_blocks.select("network", "geoname_id", parse_long("geoname_id").alias("_id"))
    known = geo.countries_by_id(t.country_names).select(F.col("geoname_id").alias("_id")).distinct()
    known = known.withColumn("_known", F.lit(True))
    joined = blocks.join(known, "_id", "left")
    reason = F.when(F.col("_id").isNull(), F.lit("no_id")).when(F.col("_known").isNull(), F.lit("unknown_id"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("network", "geoname_id", "reason")


def country_address_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per country label: ranges in the index and addresses they cover."""
    index = country_index_of(open_tables(spark, folder))
    return index.groupBy("label").agg(
        F.count(F.lit(1)).alias("ranges"), F.sum(F.col("hi") - F.col("lo") + 1).alias("addresses")
    )
