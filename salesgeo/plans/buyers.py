"""Reports on buyers: their sessions, how many there are in a week, where they spend, and how to hide them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgeo.functions.cidr import network_text
from salesgeo.functions.parsing import wall_clock_hour
from salesgeo.operators import geo
from salesgeo.operators.cleaning import valid_purchases
from salesgeo.operators.prefixes import heavy_prefixes, network_start, with_shared_network
from salesgeo.plans.curation import clean_purchases
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.purchase_reports import event_day, is_finite
from salesgeo.session import scratch_folder
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import commits

#: A pause this long ends a session.
SESSION_GAP = "INTERVAL 30 MINUTES"
#: Share of all spending from which a prefix is called heavy.
HEAVY_SHARE = 0.005
#: Buyers that must share a network before partners may see it.
LEAST_BUYERS = 20
WEEK = 7


def heavy_address_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and networks that spending is concentrated in, beyond what a heavy part of them explains."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    placed = valid.where(is_finite("price") & F.col("ip").between(0, 2**32 - 1)).select("ip", "price")
    found = heavy_prefixes(placed, HEAVY_SHARE)
    return found.select(network_text("start", "prefix").alias("prefix"), F.col("own").alias("own_sales"), "sales", "purchases")


def session_pieces(purchases: DataFrame) -> DataFrame:
    """Purchases of each buyer summed per half hour of the clock.

    Two purchases in one half hour always belong to one session, so this loses nothing, and
    however busy a buyer is, at most 48 rows a day are left.
    """
    timed = purchases.where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    return timed.groupBy("ip", wall_clock_hour(F.col("event_time")).alias("hour"), (F.minute("event_time") >= 30).alias("late")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("price").alias("sales"),
        F.collect_set("category").alias("categories"),
    )


def sessions_of(pieces: DataFrame) -> DataFrame:
    """One row per session from half-hour pieces; pieces of one half hour may come in several rows."""
    union = F.array_distinct(F.flatten(F.collect_list("categories")))
    whole = pieces.groupBy("ip", "hour", "late").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("purchases").alias("purchases"), F.sum("sales").alias("sales"), union.alias("categories")
    )
    buyer = Window.partitionBy("ip").orderBy("first")
    opens = F.coalesce(F.col("first") >= F.lag("last").over(buyer) + F.expr(SESSION_GAP), F.lit(True))
    numbered = whole.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(buyer))
    return numbered.groupBy("ip", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("purchases").alias("purchases"),
        F.sum("sales").alias("sales"),
        F.size(union).cast("bigint").alias("categories"),
    ).drop("_session")


def buyer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of each buyer with pauses of less than half an hour between them; redelivered lines count once."""
    return sessions_of(session_pieces(clean_purchases(open_tables(spark, folder).purchase_lines)))


def weekly_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Different buyers per country on each day and in the week up to it.

    A buyer counts from a purchase day until a week later, or until the next purchase
    renews them.  So each purchase day adds a buyer on one day and takes one away on
    another, and running totals give every week without counting any of them anew.
    """
    t = open_tables(spark, folder)
    valid = valid_purchases(t.purchase_lines).select("ip", event_day().alias("day"))
    bought = valid.where(F.col("ip").isNotNull() & F.col("day").isNotNull()).distinct()
    renewed = F.lead("day").over(Window.partitionBy("ip").orderBy("day"))
    bought = bought.withColumn("_until", F.least(F.date_add("day", WEEK), renewed))
    placed = geo.resolve_country(bought, country_lookup_of(t), "ip", "country")
    comes = F.struct(F.col("day").alias("day"), F.lit(1).alias("n"), F.lit(1).alias("new"))
    goes = F.struct(F.col("_until").alias("day"), F.lit(-1).alias("n"), F.lit(0).alias("new"))
    changes = placed.select("country", F.inline(F.array(comes, goes))).groupBy("country", "day").agg(F.sum("n").alias("_n"), F.sum("new").alias("_new"))
    days = Window.partitionBy("country").orderBy("day")
    last = changes.where("_new > 0").agg(F.max("day")).scalar()
    spans = changes.select(
        "country", "day", "_new", F.sum("_n").over(days).alias("buyers_week"), F.date_sub(F.lead("day").over(days), 1).alias("_next")
    ).where((F.col("buyers_week") > 0) & (F.col("day") <= last)).withColumn("_to", F.least("_next", last))
    each = spans.select("country", F.explode(F.sequence("day", "_to")).alias("_day"), "day", "_new", "buyers_week")
    return each.select(
        "country", F.col("_day").alias("day"), F.when(F.col("_day") == F.col("day"), F.col("_new")).otherwise(0).cast("bigint").alias("buyers_day"), "buyers_week"
    )


def shareable_of(lines: DataFrame, least: int = LEAST_BUYERS) -> DataFrame:
    """Clean purchases with a network that ``least`` buyers share in place of the address."""
    # Copies of a line name the same buyer, so buyers are counted without looking for copies.
    rows = with_shared_network(clean_purchases(lines), least, addresses=valid_purchases(lines))
    network = F.when(F.col("network_prefix").isNotNull(), network_text(network_start("ip", "network_prefix"), "network_prefix"))
    return rows.select(network.alias("network"), "category", "name", "price", F.to_date("event_time").alias("event_day"))


def shareable_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase table for partners, written to the shared scratch folder without addresses, ids or sources."""
    path = scratch_folder(spark, "shareable_purchases")
    # Sorted by what it shows, so the order of rows tells nothing about their origin.
    shared = shareable_of(open_tables(spark, folder).purchase_lines)
    commits.write_next(shared.sort(*shared.columns), path)
    return commits.read_latest(spark, path, shared.columns)
