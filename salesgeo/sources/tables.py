"""Readers for the four input tables and their raw file forms.

The jobs accept their inputs in two shapes:

* a folder of Parquet tables (``purchase_lines``, ``network_blocks``,
  ``country_names``, ``code_lookup_lines``), one row per raw text line or CSV
  row, as a landing zone would store them;
* the raw delivered files themselves: ``;``-separated event files under nested
  folders, and the comma-separated geography and lookup files.

Both give DataFrames with the same columns, so every operator works on either.
Schemas are fixed; nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgeo.operators.ranges import DEFAULT_BROADCAST_ROWS, size_checked_broadcast

PURCHASE_LINES_SCHEMA = "file_path STRING, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line STRING"

BLOCK_COLUMNS = [
    "network",
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
    "is_anonymous_proxy",
    "is_satellite_provider",
]

COUNTRY_COLUMNS = [
    "geoname_id",
    "locale_code",
    "continent_code",
    "continent_name",
    "country_iso_code",
    "country_name",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread_over_cores(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` over all cores when its scan has fewer splits.

    For inputs known to be a few large row groups; it shuffles every row.

    A Parquet file is split by row group, so a large file written as one row
    group is read by one task and every per-line step after it runs serially.
    Inputs with at least as many splits as cores (any input at cluster scale)
    are returned unchanged, with no shuffle.  Hash partitioning on ``keys`` is
    deterministic, so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


@dataclass(frozen=True)
class SalesTables:
    """The input tables of one data folder, read lazily on attribute access."""

    spark: SparkSession
    folder: str

    @property
    def purchase_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "purchase_lines")

    @property
    def network_blocks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "network_blocks")

    @property
    def country_names(self) -> DataFrame:
        return read_table(self.spark, self.folder, "country_names")

    @property
    def code_lookup_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "code_lookup_lines")


def open_tables(spark: SparkSession, folder: str) -> SalesTables:
    return SalesTables(spark, folder)


def read_event_files(spark: SparkSession, root: str, line_numbers: bool = True) -> DataFrame:
    """Read every event file under ``root``, at any folder depth.

    Returns the ``purchase_lines`` columns: ``file_path`` (the file's URI),
    ``line_no``, ``arrived_at`` (the file's modification time) and ``line``.
    Lines are read as plain text, so quotes and commas are ordinary characters.

    ``line_no`` is recovered without funnelling a file through one task: rows
    keep their order inside each input split, so a row's number is its offset
    in the split plus the line counts of the file's earlier splits, found from
    a one-row-per-split summary.  With ``line_numbers=False`` it is NULL.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
            F.col("value").alias("line"),
        )
    )
    if not line_numbers:
        return raw.select("file_path", F.lit(None).cast("bigint").alias("line_no"), "arrived_at", "line")
    rows = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per input split: broadcast once its size is proven, so the lines
    # themselves are never shuffled for numbering.
    splits = size_checked_broadcast(splits.select("file_path", "_block", "_first", "_offset"), DEFAULT_BROADCAST_ROWS)
    return rows.join(splits, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "arrived_at",
        "line",
    )


def read_geo_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read comma-separated geography files with a header line in every file.

    Real CSV quoting applies, so a quoted name keeps its inner comma, and doubled quotes are one.  All
    columns are text; missing trailing fields read as NULL.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    return reader.option("escape", '"').schema(schema).csv(path)


def read_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_geo_csv(spark, path, BLOCK_COLUMNS)


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_geo_csv(spark, path, COUNTRY_COLUMNS)


@dataclass(frozen=True)
class DeliveredFiles:
    """The tables behind the country reports, read from event files and geography CSV files.

    The event files are listed once for all reports.
    """

    spark: SparkSession
    events_root: str
    blocks_path: str
    countries_path: str

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return read_event_files(self.spark, self.events_root, line_numbers=False)

    @property
    def network_blocks(self) -> DataFrame:
        return read_blocks_csv(self.spark, self.blocks_path)

    @property
    def country_names(self) -> DataFrame:
        return read_countries_csv(self.spark, self.countries_path)


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an address-to-code lookup file as ``(line_no, line)`` rows.

    Line numbers follow the same split-order rule as :func:`read_event_files`.
    """
    return read_event_files(spark, path).select("line_no", "line")
