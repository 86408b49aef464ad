"""A stored country range index that follows the block list from edition to edition.

The index is kept in parts, one per /8 network, with every range's start, end and the end
that its block had before the next start cut it.  An update finds the starts at which the
new edition differs, builds the parts around them anew and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgeo.operators.geo import block_country_ranges
from salesgeo.operators.ranges import clip_to_next_start, compare_indexes, keep_one_per_start
from salesgeo.session import checkpoint_root
from salesgeo.streaming import commits

PART_BITS = 24
STORED = "lo BIGINT, hi BIGINT, label STRING, block_hi BIGINT, part INT"


def stored_index(spark: SparkSession, store: str) -> DataFrame:
    """The current ``(lo, hi, label)`` index under ``store``; empty before the first update."""
    return _stored(spark, store).select("lo", "hi", "label")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return commits.read_parts(spark, store, "ranges", STORED, "part")


def update_country_index(blocks: DataFrame, countries: DataFrame, store: str) -> DataFrame:
    """Bring the index under ``store`` to this edition; return ``(lo, hi, old_country, new_country)`` for what changed.

    NULL stands for addresses without a country.  Fails on a block whose network is no valid
    CIDR text, before anything is changed.  A run that stops half-way leaves the old index;
    a repeated run finds no difference and changes nothing.
    """
    spark = blocks.sparkSession
    ranges = block_country_ranges(blocks, countries).select("lo", "hi", F.col("country_name").alias("label"))
    checkpoint_root(spark)
    new = keep_one_per_start(ranges, ["hi", "label"], ["hi", "label"]).checkpoint()
    old = _stored(spark, store)
    before = old.select("lo", F.struct("block_hi", "label").alias("_old"))
    after = new.select("lo", F.struct("hi", "label").alias("_new"))
    part = F.shiftright("lo", PART_BITS).cast("int")
    changed = before.join(after, "lo", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    changed = changed.select(part.alias("part")).distinct()
    # The first range of a part ends the last one before it, so the nearest part before a changed one
    # that has ranges is built anew too.  At most one row per part.
    held = new.select(part.alias("part")).union(old.select("part")).distinct()
    behind = held.join(changed.withColumn("_changed", F.lit(True)), "part", "left").withColumn(
        "_next_changed", F.lead("_changed").over(Window.orderBy("part"))
    )
    touched = [r["part"] for r in behind.where("_changed or _next_changed").collect()]
    if not touched:
        return _changes(old.where("false"), new.where("false"))
    rebuilt = _clipped(new, part, touched).checkpoint()
    was = old.where(F.col("part").isin(touched))
    path = f"{store}/_changes"
    changes = _changes(was, rebuilt)
    commits.write_next(changes, path)
    commits.replace_parts(spark.createDataFrame([(p,) for p in touched], "part INT"), {"ranges": rebuilt}, store, "part")
    return commits.read_latest(spark, path, changes.columns)


def _clipped(new: DataFrame, part, touched: list[int]) -> DataFrame:
    """The touched parts of the new index; the first start of each part behind them only cuts the range before it."""
    placed = new.withColumn("part", part)
    firsts = placed.groupBy("part").agg(F.min_by(F.struct("lo", "hi", "label"), "lo").alias("_f")).select("_f.lo", "_f.hi", "_f.label", "part")
    rows = placed.where(F.col("part").isin(touched)).unionByName(firsts.where(~F.col("part").isin(touched)))
    rows = clip_to_next_start(rows.withColumn("block_hi", F.col("hi")))
    return rows.where(F.col("part").isin(touched)).select("lo", "hi", "label", "block_hi", "part")


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    found = compare_indexes(old.select("lo", "hi", "label"), new.select("lo", "hi", "label"))
    return found.select("lo", "hi", F.col("old_label").alias("old_country"), F.col("new_label").alias("new_country"))
