"""Reports over purchase lines alone: categories, products, prices and days.

Each public function takes ``(spark, folder)``, where ``folder`` holds the input
tables, and returns a lazy DataFrame.  The ``*_of`` variants take DataFrames,
so the same plan runs over raw event files, a landing table or a stream batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.functions.parsing import address_key, field, parse_long, parse_price, wall_clock_hour
from salesgeo.operators.cleaning import lines_with_fields, valid_purchases, with_fields
from salesgeo.operators.ranking import rank_within_spread, top_k, top_n_per_group
from salesgeo.sources.tables import open_tables

TOP_N = 10


def is_finite(c: str) -> Column:
    x = F.col(c)
    return ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))


def event_day(date_text: str = "date") -> Column:
    """The calendar date in the first ten characters of an event date, if real.

    Only ``YYYY-MM-DD`` prefixes that name an existing day count; every other
    spelling (``DD/MM/YYYY``, words, empty text) gives NULL.
    """
    head = F.substring(F.col(date_text), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


# --- counts per category and product -------------------------------------


def count_by_category_of(valid: DataFrame) -> DataFrame:
    return valid.groupBy("category").agg(F.count(F.lit(1)).alias("quantity"))


def count_by_product_of(valid: DataFrame) -> DataFrame:
    return valid.groupBy("category", F.col("name").alias("product_name")).agg(F.count(F.lit(1)).alias("count"))


def top_categories_of(valid: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_k(count_by_category_of(valid), n, [F.desc("quantity"), F.asc("category")])


def top_products_with_counts_of(valid: DataFrame, n: int = TOP_N) -> DataFrame:
    counts = count_by_product_of(valid)
    top = top_n_per_group(counts, ["category"], [F.desc("count"), F.asc("product_name")], n)
    return top.select("category", "product_name", "count")


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of valid purchases per exact category text, no limit."""
    return count_by_category_of(valid_purchases(open_tables(spark, folder).purchase_lines))


def count_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of valid purchases per exact (category, product name), no limit."""
    return count_by_product_of(valid_purchases(open_tables(spark, folder).purchase_lines))


def rank_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product numbered within its category by count, ties by name."""
    counts = count_by_product(spark, folder)
    # A full ranking keeps every product, so a hot category is spread over
    # several tasks instead of one window partition.
    return rank_within_spread(counts, ["category"], "count", "product_name")


def top_categories(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` categories with the most valid purchase lines."""
    return top_categories_of(valid_purchases(open_tables(spark, folder).purchase_lines), n)


def top_categories_unvalidated(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` categories with the most lines of at least two fields, nothing checked."""
    rows = lines_with_fields(open_tables(spark, folder).purchase_lines, 2)
    return top_categories_of(rows, n)


def top_products(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most purchased products of every category, from valid lines."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    return top_products_with_counts_of(valid, n).select("category", "product_name")


def top_products_unvalidated(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent products per category with counts, nothing checked."""
    rows = lines_with_fields(open_tables(spark, folder).purchase_lines, 3)
    # Report order: category and count both descending, as the report table expects.
    return top_products_with_counts_of(rows, n).orderBy(F.desc("category"), F.desc("count"), F.asc("product_name"))


# --- money ------------------------------------------------------------------


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total valid spending and purchase count per category."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    return valid.groupBy("category").agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("purchases"))


def top_products_by_revenue(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with the highest finite spending in each category."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines).where(is_finite("price"))
    sums = valid.groupBy("category", F.col("name").alias("product_name")).agg(F.sum("price").alias("revenue"))
    return top_n_per_group(sums, ["category"], [F.desc("revenue"), F.asc("product_name")], n)


def price_stats_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count, range, mean, refunds and non-finite prices of valid purchases per category."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    finite = is_finite("price")
    fprice = F.when(finite, F.col("price"))
    return valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(fprice).alias("priced"),
        F.min(fprice).alias("min_price"),
        F.max(fprice).alias("max_price"),
        F.avg(fprice).alias("mean_price"),
        F.count(F.when(finite & (F.col("price") < 0), F.lit(1))).alias("refunds"),
        F.count(F.when(~finite, F.lit(1))).alias("nonfinite"),
    )


def distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact product names per category of valid purchases."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    # Deduplicate (category, name) first: a two-step plan with map-side
    # combining, so a hot category does not carry its raw rows to one task.
    pairs = valid.select("category", "name").distinct()
    return pairs.groupBy("category").agg(F.count("name").alias("products"))


def daily_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases per event day (NULL when the date is unusable) and category."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    return valid.groupBy(event_day().alias("event_day"), "category").agg(F.count(F.lit(1)).alias("quantity"))


def late_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: lines, undated lines, late lines and the greatest lateness."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    days = valid.select(F.to_date("arrived_at").alias("arrival_day"), event_day().alias("event_day"))
    lateness = F.datediff("arrival_day", "event_day")
    return days.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("event_day").isNull(), F.lit(1))).alias("undated"),
        F.count(F.when(lateness >= 1, F.lit(1))).alias("late_lines"),
        F.max(lateness).cast("int").alias("max_lateness"),
    )


def report_all_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Category counts under the unvalidated, validated and geo row policies."""
    lines = open_tables(spark, folder).purchase_lines
    split = with_fields(lines).where(F.col("n_fields") >= 2)
    six = F.col("n_fields") >= 6
    id_ok = parse_long(field("_parts", 1)).isNotNull()
    price_ok = parse_price(field("_parts", 4)).isNotNull()
    ip_ok = address_key(field("_parts", 6)).isNotNull()
    # One pass over the lines with conditional counts, instead of three scans
    # joined on category.
    return split.groupBy(field("_parts", 2).alias("category")).agg(
        F.count(F.lit(1)).alias("unvalidated"),
        F.count(F.when(six & id_ok & price_ok, F.lit(1))).alias("valid"),
        F.count(F.when(six & price_ok & ip_ok, F.lit(1))).alias("geo_valid"),
    )


def hourly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases per category and hour of file arrival (the batch form of
    the streaming hourly counts, for backfills and reconciliation)."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    return valid.groupBy(wall_clock_hour(F.col("arrived_at")).alias("window_start"), "category").agg(F.count(F.lit(1)).alias("quantity"))
