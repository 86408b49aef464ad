"""Record-level views of the feed and its quality: parsed and typed rows,
rejections, duplicate ids, redeliveries and category spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesgeo.functions.parsing import address_key, field
from salesgeo.operators.cleaning import (
    TYPED_COLUMNS,
    geo_valid_purchases,
    purchase_fields as split_purchase_fields,
    reject_reason,
    rejected_lines as rejected_lines_of,
    typed_purchases,
    valid_purchases,
    with_fields,
)
from salesgeo.plans.jobs import ingest_lines
from salesgeo.session import scratch_folder
from salesgeo.sources.tables import open_tables


def purchase_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line as its field count and first six positional fields."""
    return split_purchase_fields(open_tables(spark, folder).purchase_lines)


def purchases_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least six fields, typed; failed conversions are NULL."""
    return typed_purchases(open_tables(spark, folder).purchase_lines).select(*TYPED_COLUMNS)


def purchases_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with a valid id and price: the validated reports' input."""
    return valid_purchases(open_tables(spark, folder).purchase_lines).select(*TYPED_COLUMNS)


def purchases_geo_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Price and address key of rows with both valid, whatever the id."""
    return geo_valid_purchases(open_tables(spark, folder).purchase_lines).select("file_path", "line_no", "price", "ip")


def purchase_address_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw address text with its numeric key and row count."""
    split = with_fields(open_tables(spark, folder).purchase_lines).where(F.col("n_fields") >= 6)
    # Count first, then parse once per distinct text rather than once per row.
    counts = split.groupBy(field("_parts", 6).alias("address")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("address", address_key("address").alias("ip"), "rows")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the validated reports drop, with the first failing reason."""
    return rejected_lines_of(open_tables(spark, folder).purchase_lines)


def rejected_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per arrival day and reason, with their share of the day."""
    lines = open_tables(spark, folder).purchase_lines
    # One pass: per (day, reason) counts, where reason NULL marks accepted lines;
    # the day totals are a sum over that small result.
    per = reject_reason(lines).groupBy(F.to_date("arrived_at").alias("arrival_day"), "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )
    day_total = F.sum("lines").over(Window.partitionBy("arrival_day"))
    return (
        per.withColumn("_day_lines", day_total)
        .where(F.col("reason").isNotNull())
        .select("arrival_day", "reason", "lines", (F.col("lines") / F.col("_day_lines")).alias("share"))
    )


def duplicate_purchase_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ids on two or more rows, with distinct line texts and files among them."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines, keep_line=True)
    # First find the repeated ids by shuffling ids alone (partially aggregated
    # per task); only rows of those ids then move with their line texts.
    repeated = valid.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)
    rows = valid.join(repeated, "id")
    per_line_file = rows.groupBy("id", "occurrences", "line", "file_path").agg(F.count(F.lit(1)).alias("_n"))
    return per_line_file.groupBy("id", "occurrences").agg(
        F.count_distinct("line").alias("distinct_lines"),
        F.count_distinct("file_path").alias("files"),
    )


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty line texts seen under two or more files, with first and last arrival."""
    lines = open_tables(spark, folder).purchase_lines.where(F.col("line") != "")
    hashed = lines.withColumn("_h", F.xxhash64("line"))
    # Candidates first, moving 8-byte hashes instead of line texts: a hash whose
    # rows span two or more files.  A collision can only add a candidate, never
    # hide one, and the exact grouping below removes false candidates.
    candidates = (
        hashed.groupBy("_h")
        .agg(F.min("file_path").alias("_a"), F.max("file_path").alias("_b"))
        .where(F.col("_a") != F.col("_b"))
        .select("_h")
    )
    rows = hashed.join(candidates, "_h")
    per_file = rows.groupBy("line", "file_path").agg(F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last"))
    return (
        per_file.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("_first").alias("first_arrival"),
            F.max("_last").alias("last_arrival"),
        )
        .where(F.col("files") >= 2)
    )


@F.pandas_udf(StringType())
def normalize_category(texts: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case; each spelling of a batch is treated once."""
    known = {t: unicodedata.normalize("NFC", t).strip().lower() for t in texts.dropna().unique()}
    return texts.map(known)


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings that collapse to the same normalized text."""
    valid = valid_purchases(open_tables(spark, folder).purchase_lines)
    # Aggregate to one row per raw spelling before any Python runs, so the
    # normalizer sees each distinct text once.
    spellings = valid.groupBy(F.col("category").alias("variant")).agg(F.count(F.lit(1)).alias("quantity"))
    normalized = spellings.withColumn("normalized", normalize_category("variant"))
    shared = normalized.groupBy("normalized").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") >= 2)
    return normalized.join(shared, "normalized").select("variant", "normalized", "quantity")


def ingest_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed purchases and the quarantine of short lines to the shared scratch folder; return the former."""
    root = scratch_folder(spark, "ingested_lines")
    ingest_lines(open_tables(spark, folder).purchase_lines, f"{root}/purchases", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/purchases")
