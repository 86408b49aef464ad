"""Top-k, per-group ranking and report ordering.

Ties are never left to chance: every ordering ends in the group's key, so a
report is a true top-N and the same input always gives the same rows.
``top_k`` plans as a bounded ``TakeOrderedAndProject``; a rank filter plans a
``WindowGroupLimit`` that trims each group before the shuffle, so a hot group
never brings its whole product list to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgeo.operators.ranges import DEFAULT_BROADCAST_ROWS, size_checked_broadcast
from salesgeo.session import checkpoint_root

#: Row ids that Spark hands out hold the number of the task above this bit.
TASK_BITS = 33


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... in ``order``; ties get distinct numbers."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered in ``name``."""
    return rank_within(df, group, order, name).where(F.col(name) <= n)


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """A whole report, largest measure first, ties by key with NULL last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key))


def rank_within_spread(df: DataFrame, group: list[str], measure: str, tie: str, name: str = "rank") -> DataFrame:
    """Number the rows of each group by falling ``measure``, then ``tie``, without sorting a whole group on one task.

    All rows are sorted over many tasks and kept in that order; a row's number is its place
    in its task plus the rows of its group in earlier tasks, which a summary of one row per
    task and group gives.  Neither a large group nor many equal measures fill a task.
    """
    checkpoint_root(df.sparkSession)
    order = [*[F.asc_nulls_last(g) for g in group], F.desc(measure), F.asc(tie)]
    rows = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", TASK_BITS)
    runs = rows.groupBy(task.alias("_task"), *group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    runs = runs.select(F.col("_task"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], offset)
    same = [task == F.col("_task"), *[F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]]
    return rows.join(size_checked_broadcast(runs, DEFAULT_BROADCAST_ROWS), same).select(
        *df.columns, (F.col("_at") + F.col("_offset")).alias(name)
    )
