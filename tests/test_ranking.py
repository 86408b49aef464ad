"""Rankings that spread large groups over several tasks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesgeo.operators.ranking import rank_within_spread


def test_equal_counts_are_numbered_over_several_tasks(spark):
    # Invented products that all tie and share the start of their names, and a few others.
    many = spark.range(100_000).select(F.lit("tools").alias("category"), F.format_string("SKU-%06d", "id").alias("name"), F.lit(3).alias("n"))
    few = spark.createDataFrame([("toys", "b", 1), ("toys", "a", 1), ("toys", "c", 9), (None, "x", 2), ("tools", None, 3)], "category string, name string, n int")
    rows = many.unionByName(few)
    # Small partitions would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_within_spread(rows, ["category"], "n", "name")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    plain = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("n"), F.asc("name")))
    wrong = ranked.join(rows.withColumn("want", plain), ["name", "n"]).where("rank <> want")
    assert ranked.count() == 100_005 and wrong.isEmpty()
    assert ranked.select(F.spark_partition_id()).distinct().count() > 1
