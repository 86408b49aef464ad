"""The clean purchase table for analysts: one row per purchase, typed, with its country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.functions.parsing import event_time
from salesgeo.operators import geo
from salesgeo.operators.cleaning import first_deliveries, rejected_lines, valid_purchases
from salesgeo.operators.ranges import SizedIndex
from salesgeo.plans.geography import country_lookup_of
from salesgeo.plans.line_quality import normalize_category
from salesgeo.session import scratch_folder
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import commits

CURATED_COLUMNS = ["file_path", "line_no", "arrived_at", "id", "category", "name", "price", "event_time", "ip", "country"]


def clean_purchases(lines: DataFrame) -> DataFrame:
    """Valid purchases at their first delivery, with unified categories and event time."""
    return unified(valid_purchases(first_deliveries(lines)))


def unified(valid: DataFrame) -> DataFrame:
    """Typed purchases with categories in their normalized form and ``event_time``."""
    return valid.withColumn("category", normalize_category("category")).withColumn("event_time", event_time(F.col("date")))


def curated_of(lines: DataFrame, index: DataFrame | SizedIndex) -> DataFrame:
    """The clean purchases with their country."""
    return geo.resolve_country(clean_purchases(lines), index, "ip", "country").select(*CURATED_COLUMNS)


def curate(lines: DataFrame, index: DataFrame | SizedIndex, table_path: str, rejected_path: str) -> DataFrame:
    """Write a new version of the curated table, by event day, and of the lines set aside; return the table.

    Readers see the last complete version only, so a rerun replaces purchases instead of
    adding them again, and a run that stops half-way changes nothing.
    """
    unusable = rejected_lines(lines).where(F.col("reason") != "bad_address")
    commits.write_next(unusable, rejected_path)
    by_day = curated_of(lines, index).withColumn("event_day", F.to_date("event_time")).hint("rebalance", "event_day")
    commits.write_next(by_day, table_path, partition_by=["event_day"])
    return commits.read_latest(lines.sparkSession, table_path, CURATED_COLUMNS)


def curated_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table of all lines in ``folder``, written to the shared scratch folder."""
    t = open_tables(spark, folder)
    root = scratch_folder(spark, "curated_purchases")
    return curate(t.purchase_lines, country_lookup_of(t), f"{root}/purchases", f"{root}/rejected")
