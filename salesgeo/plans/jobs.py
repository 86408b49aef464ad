"""End-to-end batch jobs: read delivered files, build reports, write them out.

These wire a source, a report plan and a sink together, the way a scheduled
job runs them.  Each reads its inputs once and performs one write action per
output table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.operators.cleaning import TYPED_COLUMNS, lines_with_fields, short_lines, typed_purchases, valid_purchases
from salesgeo.operators.geo import country_range_index
from salesgeo.operators.ranges import SizedIndex
from salesgeo.plans import country_reports
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.purchase_reports import TOP_N, top_categories_of, top_products_with_counts_of
from salesgeo.session import checkpoint_root
from salesgeo.sinks.jdbc import append_country_sales, append_top_categories, append_top_products
from salesgeo.sources.tables import DeliveredFiles, read_event_files


def top_categories_job(spark: SparkSession, events_root: str, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read every event file under ``events_root`` at any depth, report the ten
    categories with the most valid lines and append them to the report table."""
    report = top_categories_of(valid_purchases(read_event_files(spark, events_root, line_numbers=False)), TOP_N)
    append_top_categories(report, url, properties)
    return report


def top_categories_unvalidated_job(
    spark: SparkSession, events_root: str, url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The unvalidated variant: any line with a category field counts."""
    rows = lines_with_fields(read_event_files(spark, events_root, line_numbers=False), 2)
    report = top_categories_of(rows, TOP_N)
    append_top_categories(report, url, properties)
    return report


def top_products_job(
    spark: SparkSession,
    events_root: str,
    url: str,
    properties: dict[str, str] | None = None,
    validated: bool = True,
    connections: int | None = None,
) -> DataFrame:
    """Top ten products of every category, appended as (category, product_name)."""
    lines = read_event_files(spark, events_root, line_numbers=False)
    rows = valid_purchases(lines) if validated else lines_with_fields(lines, 3)
    report = top_products_with_counts_of(rows, TOP_N)
    append_top_products(report, url, properties, connections)
    return report


def country_reports_job(
    spark: SparkSession,
    events_root: str,
    blocks_path: str,
    countries_path: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The three country spending reports over delivered event files and geography CSV files.

    Returns ``(report, country, sales)``, one row per report and country.  With a database
    ``url`` the exact-address report is also appended to the country sales table.
    """
    files = DeliveredFiles(spark, events_root, blocks_path, countries_path)
    exact = country_reports.sales_by_country_exact_of(files)
    if url is not None:
        append_country_sales(exact, url, properties)
    # Both lookups share one index, read from the CSV files once.
    checkpoint_root(spark)
    lookup = country_lookup_of(files)
    index = SizedIndex(lookup.ranges.checkpoint(), lookup.most_rows)
    reports = {
        "sales_by_country": country_reports.sales_by_country_of(files, index).toDF("country", "sales"),
        "top_countries": country_reports.top_countries_of(files, index=index),
        "sales_by_country_exact": exact,
    }
    named = [rows.select(F.lit(name).alias("report"), "country", "sales") for name, rows in reports.items()]
    return reduce(DataFrame.unionByName, named)


def ingest_lines(lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write the typed purchases table and the quarantine of short lines.

    Nothing is deduplicated; typed rows plus quarantined rows equal the input.
    Both paths must not exist yet; nothing is overwritten.
    """
    typed_purchases(lines).select(*TYPED_COLUMNS).write.parquet(typed_path)
    short_lines(lines).write.parquet(quarantine_path)


def save_country_index(blocks: DataFrame, countries: DataFrame, path: str) -> None:
    """Build the disjoint country range index and store it as a table for lookups."""
    country_range_index(blocks, countries).write.parquet(path)
