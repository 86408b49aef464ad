"""Reports on how customers buy, how complete sales are, and how sure their countries are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgeo.operators import geo
from salesgeo.operators.cleaning import first_deliveries, valid_purchases
from salesgeo.operators.ranking import top_n_per_group
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.line_quality import normalize_category
from salesgeo.plans.purchase_reports import TOP_N, event_day, is_finite
from salesgeo.session import checkpoint_root
from salesgeo.sources.tables import open_tables


def misplaced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Spending whose reported country is not that of the smallest block around the address.

    Range lookups let a nested block end the block around it, so addresses behind the nested
    one miss their country; this shows how much money that moves, and between which countries.
    """
    t = open_tables(spark, folder)
    valid = valid_purchases(t.purchase_lines).where(F.col("ip").isNotNull() & is_finite("price"))
    # Both lookups run once per distinct address.
    per_ip = valid.groupBy("ip").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s"))
    placed = geo.resolve_country(per_ip, country_lookup_of(t), "ip", "reported")
    placed = geo.smallest_block_country(placed, t.network_blocks, t.country_names, "ip", "containing")
    return placed.where(~F.col("reported").eqNullSafe(F.col("containing"))).groupBy("reported", "containing").agg(
        F.sum("_n").alias("purchases"), F.sum("_s").alias("sales")
    )


def sales_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spending of each event day known after every further day of arrivals.

    A line delivered again is not a late sale, so each line counts at its first arrival.
    """
    firsts = first_deliveries(open_tables(spark, folder).purchase_lines)
    dated = valid_purchases(firsts).where(is_finite("price")).withColumn("event_day", event_day())
    lag = F.datediff(F.to_date("arrived_at"), "event_day").alias("lag_days")
    per_lag = dated.where(F.col("event_day").isNotNull()).groupBy("event_day", lag).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s")
    )
    day = Window.partitionBy("event_day")
    so_far = day.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("_n").over(so_far)
    return per_lag.select(
        "event_day",
        "lag_days",
        known.alias("purchases_known"),
        F.sum("_s").over(so_far).alias("sales_known"),
        (known / F.sum("_n").over(day)).alias("share_known"),
    )


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories with common buyers, and how far above chance they share them."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines).where(F.col("ip").isNotNull())
    # Spellings are unified after the first distinct, which leaves few rows for Python.
    bought = valid.select("ip", "category").distinct().select("ip", normalize_category("category").alias("category")).distinct()
    # Read five times below, so the purchase lines are parsed once.
    checkpoint_root(spark)
    bought = bought.checkpoint()
    buyers = bought.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("ip")).scalar()
    first, second = bought.withColumnRenamed("category", "category_a"), bought.withColumnRenamed("category", "category_b")
    both = first.join(second, "ip").where(F.col("category_a") < F.col("category_b")).groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("buyers_both")
    )
    rows = both.join(buyers.toDF("category_a", "buyers_a"), "category_a").join(buyers.toDF("category_b", "buyers_b"), "category_b")
    lift = F.col("buyers_both").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return rows.select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))


def distinctive_products_by_country(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` products of each country that sell furthest above their worldwide share."""
    t = open_tables(spark, folder)
    facts = valid_purchases(t.purchase_lines).withColumnRenamed("name", "product_name")
    counts = geo.country_aggregate(facts, country_lookup_of(t), ["category", "product_name"], {}, "purchases")
    countries = counts.groupBy(F.col("country").alias("_c")).agg(F.sum("purchases").alias("_of_country"))
    products = counts.groupBy("category", "product_name").agg(F.sum("purchases").alias("_of_product"))
    total = counts.agg(F.sum("purchases")).scalar()
    rows = counts.join(products, ["category", "product_name"]).join(countries, F.col("country").eqNullSafe(F.col("_c")))
    rows = rows.withColumn("_all", total)
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("purchases", "_all", "_of_country", "_of_product")}
    # The excess times the number of all rows: whole numbers, so ties are exact.
    rows = rows.withColumn("_excess", exact["purchases"] * exact["_all"] - exact["_of_country"] * exact["_of_product"])
    top = top_n_per_group(
        rows.where(F.col("_excess") > 0), ["country"], [F.desc("_excess"), F.asc("category"), F.asc("product_name")], n
    )
    expected = F.col("_of_country").cast("double") * F.col("_of_product") / F.col("_all")
    return top.select("country", "category", "product_name", "purchases", expected.alias("expected"), "rank")
