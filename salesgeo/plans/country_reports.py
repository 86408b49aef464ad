"""Reports that resolve buyer addresses to countries or lookup codes.

A purchase's country is the label of the disjoint country range that contains
its address key (see :mod:`salesgeo.operators.ranges`); a NULL or unmatched key
gives the NULL country, which is a group of its own in every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.operators import geo
from salesgeo.operators.cleaning import geo_valid_purchases, typed_purchases, valid_purchases
from salesgeo.operators.ranges import DEFAULT_BROADCAST_ROWS, SizedIndex, bucketed_index, size_checked_broadcast
from salesgeo.operators.ranking import sort_by_measure, top_k, top_n_per_group
from salesgeo.plans.geography import code_lookup_of, country_lookup_of
from salesgeo.plans.purchase_reports import event_day, is_finite
from salesgeo.sources.tables import DeliveredFiles, SalesTables, open_tables

TOP_N = 10


def resolved_valid(tables: SalesTables, out: str = "country") -> DataFrame:
    """Valid purchases with their resolved country in column ``out``."""
    valid = valid_purchases(tables.purchase_lines)
    return geo.resolve_country(valid, country_lookup_of(tables), "ip", out)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Total valid spending per buyer country, largest first, no limit; NULL is one group."""
    return sales_by_country_of(open_tables(spark, folder))


def sales_by_country_of(t: SalesTables | DeliveredFiles, index: SizedIndex | None = None) -> DataFrame:
    index = index or country_lookup_of(t)
    totals = geo.country_aggregate(valid_purchases(t.purchase_lines), index, [], {"price": "price"}, out="countryName")
    return sort_by_measure(totals, "price", "countryName")


def top_countries(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` countries with the highest spending over rows with a valid
    price and address, whatever the id."""
    return top_countries_of(open_tables(spark, folder), n)


def top_countries_of(t: SalesTables | DeliveredFiles, n: int = TOP_N, index: SizedIndex | None = None) -> DataFrame:
    index = index or country_lookup_of(t)
    totals = geo.country_aggregate(geo_valid_purchases(t.purchase_lines), index, [], {"price": "sales"})
    return top_k(totals, n, [F.desc("sales"), F.asc_nulls_last("country")])


def exact_address_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales whose raw address text equals a block's network text, with
    the block's country; one row per pairing."""
    return exact_address_matches_of(open_tables(spark, folder))


def exact_address_matches_of(t: SalesTables | DeliveredFiles) -> DataFrame:
    pairs = geo.block_country_text_pairs(t.network_blocks, t.country_names).select(
        F.col("network").alias("ipaddr"), "country_name"
    )
    sales = valid_purchases(t.purchase_lines).select("file_path", "line_no", "ipaddr", "price")
    # The pairing side is reference data: broadcast it once its size is proven.
    pairs = size_checked_broadcast(pairs, DEFAULT_BROADCAST_ROWS)
    return sales.join(pairs, "ipaddr").select("file_path", "line_no", "ipaddr", "price", "country_name")


def sales_by_country_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per country over exact address-text pairings; empty when nothing pairs."""
    return sales_by_country_exact_of(open_tables(spark, folder))


def sales_by_country_exact_of(t: SalesTables | DeliveredFiles) -> DataFrame:
    matches = exact_address_matches_of(t)
    totals = matches.groupBy(F.col("country_name").alias("country")).agg(F.sum("price").alias("sales"))
    return sort_by_measure(totals, "sales", "country")


def enrich_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of at least six fields with its address key and country name."""
    t = open_tables(spark, folder)
    typed = typed_purchases(t.purchase_lines).select("file_path", "line_no", "ip")
    return geo.resolve_country(typed, country_lookup_of(t), "ip", "country_name")


def category_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and purchase count per (country, category) of valid purchases."""
    t = open_tables(spark, folder)
    return geo.country_aggregate(
        valid_purchases(t.purchase_lines), country_lookup_of(t), ["category"], {"price": "sales"}, "purchases"
    )


def top_categories_per_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most purchased categories of each buyer country."""
    t = open_tables(spark, folder)
    counts = geo.country_aggregate(valid_purchases(t.purchase_lines), country_lookup_of(t), ["category"], {}, "quantity")
    return top_n_per_group(counts, ["country"], [F.desc("quantity"), F.asc("category")], n)


def top_products_per_country(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most purchased (category, product) pairs of each buyer country."""
    t = open_tables(spark, folder)
    facts = valid_purchases(t.purchase_lines).withColumnRenamed("name", "product_name")
    counts = geo.country_aggregate(facts, country_lookup_of(t), ["category", "product_name"], {}, "count")
    return top_n_per_group(counts, ["country"], [F.desc("count"), F.asc("category"), F.asc("product_name")], n)


def unresolved_address_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """/16 prefixes of valid addresses that resolve to no country, by spending."""
    t = open_tables(spark, folder)
    valid = valid_purchases(t.purchase_lines).where(F.col("ip").isNotNull())
    # Resolve each distinct address once: aggregate per address, then look up.
    per_ip = valid.groupBy("ip").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s"))
    resolved = geo.resolve_country(per_ip, country_lookup_of(t), "ip", "country")
    misses = resolved.where(F.col("country").isNull())
    return misses.groupBy(F.shiftright("ip", 16).alias("prefix")).agg(
        F.sum("_n").alias("purchases"), F.sum("_s").alias("sales"), F.count(F.lit(1)).alias("addresses")
    ).orderBy(F.desc("sales"), "prefix")


def buyer_addresses_of(tables: SalesTables) -> DataFrame:
    """One row per distinct valid address key with its purchases and country."""
    valid = valid_purchases(tables.purchase_lines).where(F.col("ip").isNotNull())
    per_ip = valid.groupBy("ip").agg(F.count(F.lit(1)).alias("purchases"))
    return geo.resolve_country(per_ip, country_lookup_of(tables), "ip", "country")


def buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyer address keys and purchases per resolved country."""
    per_ip = buyer_addresses_of(open_tables(spark, folder))
    return per_ip.groupBy("country").agg(F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"))


def daily_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Valid spending and purchases per (event day, country)."""
    t = open_tables(spark, folder)
    facts = valid_purchases(t.purchase_lines).withColumn("event_day", event_day())
    totals = geo.country_aggregate(facts, country_lookup_of(t), ["event_day"], {"price": "sales"}, "purchases")
    return totals.select("event_day", "country", "sales", "purchases")


def top_addresses_by_spend(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` address keys with the highest finite valid spending, with countries."""
    t = open_tables(spark, folder)
    valid = valid_purchases(t.purchase_lines).where(F.col("ip").isNotNull() & is_finite("price"))
    per_ip = valid.groupBy("ip").agg(F.sum("price").alias("sales"), F.count(F.lit(1)).alias("purchases"))
    top = top_k(per_ip, n, [F.desc("sales"), F.asc("ip")])
    # Only the n winners are resolved.
    return geo.resolve_country(top, country_lookup_of(t), "ip", "country", broadcast_rows=None).select(
        "ip", "sales", "purchases", "country"
    )


def continent_of_country(countries: DataFrame) -> DataFrame:
    """Country name (NULL read as '') to the least continent name listed for it."""
    return countries.groupBy(F.coalesce("country_name", F.lit("")).alias("country")).agg(
        F.min("continent_name").alias("continent")
    )


def sales_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Valid spending rolled up country -> continent -> all, with purchase counts."""
    t = open_tables(spark, folder)
    per_country = geo.country_aggregate(
        valid_purchases(t.purchase_lines), country_lookup_of(t), [], {"price": "sales"}, "purchases"
    )
    # The rollup runs on one row per country, after the heavy aggregation.
    with_continent = per_country.join(continent_of_country(t.country_names), "country", "left")
    rolled = with_continent.rollup("continent", "country").agg(
        F.sum("sales").alias("sales"), F.sum("purchases").alias("purchases"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "country").when(F.col("_g") == 1, "continent").otherwise("all")
    return rolled.select(level.alias("level"), "continent", "country", "sales", "purchases")


def country_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of at least six fields with the lookup-file code of its address."""
    t = open_tables(spark, folder)
    rows = typed_purchases(t.purchase_lines).select("file_path", "line_no", F.col("ipaddr").alias("address"))
    return geo.lookup_code(rows, code_lookup_of(t), "address", "code")


def sales_by_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Valid spending and purchases per lookup-file country code."""
    t = open_tables(spark, folder)
    return geo.code_aggregate(valid_purchases(t.purchase_lines), code_lookup_of(t), [], {"price": "sales"}, "purchases")


def register_country_lookup(
    spark: SparkSession,
    index: DataFrame,
    function_name: str = "country_of",
    view_name: str = "country_range_buckets",
    bucket_bits: int = 16,
) -> None:
    """Offer the address-to-country lookup to SQL as ``function_name(ip)``.

    The index is stored as one row per bucket holding that bucket's ranges (at
    most ``2^bucket_bits`` entries, since the ranges are disjoint).  A first
    function fetches a key's bucket row by equality, which plans as a hash
    join; the second picks the containing range from that array.  Putting the
    range test inside the subquery would plan a nested loop instead.
    """
    buckets = bucketed_index(index, bucket_bits).groupBy(F.col("_bucket").alias("bucket")).agg(
        F.collect_list(F.struct("lo", "hi", "label")).alias("ranges")
    )
    buckets.createOrReplaceTempView(view_name)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function_name}_ranges(ip BIGINT)
        RETURNS ARRAY<STRUCT<lo: BIGINT, hi: BIGINT, label: STRING>>
        RETURN (SELECT any_value(ranges) FROM {view_name} WHERE bucket = shiftright(ip, {bucket_bits}))
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(ip BIGINT) RETURNS STRING
        RETURN get(filter({function_name}_ranges(ip), r -> ip BETWEEN r.lo AND r.hi), 0).label
        """
    )


def country_code_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases per (block country, lookup-file code) pair.

    The two address sources are maintained separately; this shows where they
    agree, where one of them misses, and how much spending each pairing
    carries.
    """
    t = open_tables(spark, folder)
    rows = geo.lookup_code(resolved_valid(t), code_lookup_of(t), "ipaddr", "code")
    return rows.groupBy("country", "code").agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("sales"))
