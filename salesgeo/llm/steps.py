"""Intermediate tables of operators that work in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgeo.session import scratch_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder.

    What it shuffled is freed as soon as the table stands, so the steps of an operator do
    not add up on the executors' disks.  A lost executor cannot take a finished step with it.
    """
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
