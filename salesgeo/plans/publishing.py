"""Daily reports published to their tables, such that a repeated or interrupted run leaves nothing twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.operators import geo
from salesgeo.operators.cleaning import geo_valid_purchases, valid_purchases
from salesgeo.operators.ranges import SizedIndex
from salesgeo.operators.ranking import top_n_per_group
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.purchase_reports import TOP_N
from salesgeo.session import scratch_folder
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import commits

#: Report tables: the report each one holds, and its columns besides ``run_day``.
DAILY_TABLES = {
    "top_purchased_categories": ("top_categories", "category STRING, quantity BIGINT"),
    "top_products_for_categories": ("top_products", "category STRING, product_name STRING"),
    "top_sales_by_country": ("top_countries", "country STRING, sales DOUBLE"),
}


def daily_reports(lines: DataFrame, index: DataFrame | SizedIndex, n: int = TOP_N) -> dict[str, DataFrame]:
    """The rows of every report table for each arrival day in ``lines``, from that day's lines only."""
    day = F.to_date("arrived_at").alias("run_day")
    valid = valid_purchases(lines)
    categories = valid.groupBy(day, "category").agg(F.count(F.lit(1)).alias("quantity"))
    products = valid.groupBy(day, "category", F.col("name").alias("product_name")).agg(F.count(F.lit(1)).alias("_n"))
    placed = geo_valid_purchases(lines).withColumn("run_day", day)
    return {
        "top_purchased_categories": top_n_per_group(categories, ["run_day"], [F.desc("quantity"), F.asc("category")], n).drop("rank"),
        "top_products_for_categories": top_n_per_group(products, ["run_day", "category"], [F.desc("_n"), F.asc("product_name")], n).drop("rank", "_n"),
        "top_sales_by_country": top_n_per_group(
            geo.country_aggregate(placed, index, ["run_day"], {"price": "sales"}),
            ["run_day"], [F.desc("sales"), F.asc_nulls_last("country")], n,
        ).select("run_day", "country", "sales"),
    }


def publish_days(lines: DataFrame, index: DataFrame | SizedIndex, root: str) -> None:
    """Publish the reports of every arrival day in ``lines`` to the tables under ``root``, replacing those of earlier runs.

    ``lines`` must hold all lines of its days.  Readers see the three reports of a run
    together once it is complete, and those of the run before until then.
    """
    days = lines.select(F.to_date("arrived_at").alias("run_day"))
    commits.replace_parts(days, daily_reports(lines, index), root, "run_day")


def read_daily_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of one report table, with their ``run_day``."""
    return commits.read_parts(spark, root, table, f"{DAILY_TABLES[table][1]}, run_day DATE", "run_day")


def published_reports(spark: SparkSession, root: str) -> DataFrame:
    """All report tables under ``root`` in one: a row per day, report and report row."""
    columns = {"category": "string", "product_name": "string", "country": "string", "quantity": "bigint", "sales": "double"}
    parts = []
    for table, (report, _) in DAILY_TABLES.items():
        rows = read_daily_table(spark, root, table)
        filled = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]
        parts.append(rows.select("run_day", F.lit(report).alias("report"), *filled))
    return reduce(DataFrame.unionByName, parts)


def daily_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports of all arrival days in ``folder`` to the shared scratch folder, and return what the tables hold."""
    t, root = open_tables(spark, folder), scratch_folder(spark, "daily_reports")
    publish_days(t.purchase_lines, country_lookup_of(t), root)
    return published_reports(spark, root)
