"""Write-once outputs for micro-batches and incremental runs.

A batch's rows go to a new folder ``<root>/batch_id=<n>/attempt=<id>`` and are
then recorded in the small table ``<root>/_commits``.  Readers see only
recorded attempts, so a batch that fails half-way leaves nothing visible, and
a batch replayed after a restart finds its record and writes nothing again.
Nothing is ever deleted or overwritten.

Tables that are brought up to date in parts (a day, an address block) work alike: new
parts go to a folder of their own, and one small record, written last, makes them the
current ones of all tables under ``root`` at once (:func:`replace_parts`).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = "batch_id BIGINT, attempt STRING"


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The recorded (batch_id, attempt) pairs under ``root``, or None if none yet."""
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    recorded = commits(spark, root)
    return recorded is not None and not recorded.where(F.col("batch_id") == batch_id).isEmpty()


def latest_commit(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The most recent recorded (batch_id, attempt) under ``root``."""
    recorded = commits(spark, root)
    last = None if recorded is None else recorded.orderBy(F.desc("batch_id")).first()
    return None if last is None else (last["batch_id"], last["attempt"])


def write_once(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root`` unless already recorded."""
    spark = df.sparkSession
    if is_committed(spark, root, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.partitionBy(*partition_by or []).parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA).write.mode("append").parquet(f"{root}/_commits")


def write_next(df: DataFrame, root: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new version of the table under ``root``."""
    last = latest_commit(df.sparkSession, root)
    write_once(df, root, 0 if last is None else last[0] + 1, partition_by)


def read_committed(spark: SparkSession, root: str, columns: list[str], before: int | None = None) -> DataFrame | None:
    """Rows of every recorded batch (only those below ``before`` if given)."""
    recorded = commits(spark, root)
    if recorded is None:
        return None
    if before is not None:
        recorded = recorded.where(F.col("batch_id") < before)
    rows = spark.read.parquet(root)
    return rows.join(F.broadcast(recorded.dropDuplicates(["batch_id"])), ["batch_id", "attempt"]).select(*columns)


def read_latest(spark: SparkSession, root: str, columns: list[str]) -> DataFrame | None:
    """Rows of the most recent recorded batch: the current state of a report."""
    last = latest_commit(spark, root)
    if last is None:
        return None
    return spark.read.parquet(f"{root}/batch_id={last[0]}/attempt={last[1]}").select(*columns)


PARTS_SCHEMA = "version BIGINT, part STRING, attempt STRING"


def current_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """``(part, attempt)``: the folder that holds the current rows of every part under ``root``, or None if none yet."""
    try:
        recorded = spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/_parts")
    except AnalysisException:
        return None
    return recorded.groupBy("part").agg(F.max(F.struct("version", "attempt"))["attempt"].alias("attempt"))


def replace_parts(parts: DataFrame, tables: dict[str, DataFrame], root: str, by: str) -> None:
    """Replace the rows of ``parts`` (one column, as text) in all ``tables``, for readers all at once.

    ``by`` is the column of every table that names its part.  A part without new rows is
    left empty; parts that are not named stay as they are.
    """
    attempt = f"a{uuid.uuid4().hex}"
    for name, rows in tables.items():
        # Few files per part, and a large part in several.
        rows.hint("rebalance", by).write.partitionBy(by).parquet(f"{root}/{name}/attempt={attempt}")
    _record_parts(parts, root, attempt)


def _record_parts(parts: DataFrame, root: str, attempt: str) -> None:
    spark = parts.sparkSession
    try:
        last = spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/_parts").agg(F.max("version")).first()[0]
    except AnalysisException:
        last = 0
    record = parts.distinct().select(F.lit(last + 1).cast("bigint").alias("version"), F.col(parts.columns[0]).cast("string").alias("part"), F.lit(attempt).alias("attempt"))
    # One file, which appears whole or not at all.
    record.coalesce(1).write.mode("append").parquet(f"{root}/_parts")


def read_parts(spark: SparkSession, root: str, table: str, schema: str, by: str) -> DataFrame:
    """The current rows of ``table``, whose columns ``schema`` lists, ``by`` included; empty before the first record."""
    current = current_parts(spark, root)
    if current is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, attempt STRING").parquet(f"{root}/{table}")
    # One row per part.
    found = rows.join(F.broadcast(current), (rows[by].cast("string") == current["part"]) & (rows["attempt"] == current["attempt"]), "left_semi")
    return found.drop("attempt")
