"""Disjoint range indexes and the as-of range lookup join, for integer keys.

The lookup rule is a floor search: a key takes the payload of the range with
the greatest start at or below it, and only when the key is at most that
range's end.  Making the ranges disjoint first (one range per start, each end
clipped to one below the next start) turns the floor search into plain
containment, which a hash join can answer:

1. keep one range per start (the caller picks the winner);
2. find each start's successor with ``lead`` inside the bucket ``lo >> bits``,
   and for a bucket's last range the first start of the next non-empty bucket,
   taken from a one-row-per-bucket summary (at most ``2^(32-bits)`` rows for
   32-bit keys, the only single-partition step);
3. clip ``hi`` to ``successor - 1``;
4. copy each range to every bucket it spans (disjoint ranges add at most one
   row per bucket in total) and join facts on ``key >> bits`` plus
   ``key BETWEEN lo AND hi``; the more ranges, the narrower the buckets, so a key
   is compared with a few ranges however large the index is.

A bare ``BETWEEN`` join would plan a nested loop, and on overlapping ranges it
would also multiply rows; this plan keeps exactly one output row per fact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgeo.functions.parsing import col_of
from salesgeo.session import checkpoint_root

DEFAULT_BUCKET_BITS = 16

# Largest index (in rows, after copying ranges to buckets) that is broadcast
# to every executor; beyond it the lookup becomes a shuffled join.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Keys are 32-bit addresses, and up to four times that where octets carry.
KEY_BITS = 34


class SizedIndex(NamedTuple):
    """A disjoint range index and a number of rows that it cannot exceed.

    A bound that its source gives for nothing, such as the row count of a block
    table, saves building the index once just to count it.
    """

    ranges: DataFrame
    most_rows: int


def keep_one_per_start(ranges: DataFrame, order: list[str], payload: list[str], lo: str = "lo") -> DataFrame:
    """One row per ``lo``: the row that is greatest by the columns in ``order``.

    ``order`` lists the columns compared, most significant first; ``payload``
    lists the columns returned with ``lo``.  An aggregate with map-side partial
    aggregation, so a hot start value (every /31 and /32 block starts at 0)
    is reduced before the shuffle.
    """
    cols = list(dict.fromkeys(order + payload))
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_best")
    return ranges.groupBy(lo).agg(best).select(lo, *[F.col(f"_best.{c}").alias(c) for c in payload])


def clip_to_next_start(
    ranges: DataFrame, lo: str = "lo", hi: str = "hi", bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Lower each ``hi`` to one below the next greater ``lo``.

    ``ranges`` must hold one row per ``lo``.  Other columns pass through.
    """
    bucket = F.shiftright(F.col(lo), bucket_bits)
    within = Window.partitionBy("_bucket").orderBy(lo)
    rows = ranges.withColumn("_bucket", bucket).withColumn("_next", F.lead(lo).over(within))
    # Derived from the windowed rows so the shuffle under the window is reused
    # instead of reading and aggregating the ranges a second time.
    firsts = rows.groupBy("_bucket").agg(F.min(lo).alias("_first"))
    # One row per non-empty bucket: bounded by the key width, not by the data.
    following = firsts.select(
        "_bucket", F.lead("_first").over(Window.orderBy("_bucket")).alias("_following")
    )
    joined = rows.join(F.broadcast(following), "_bucket", "left")
    successor = F.coalesce(F.col("_next"), F.col("_following"))
    clipped = F.when(successor.isNull(), F.col(hi)).otherwise(F.least(F.col(hi), successor - 1))
    return joined.withColumn(hi, clipped).drop("_bucket", "_next", "_following")


def disjoint_ranges(
    ranges: DataFrame,
    order: list[str],
    payload: list[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Keep one range per start, then clip every range to the next start.

    ``payload`` must include ``hi``.  The result has one row per distinct
    ``lo`` and non-overlapping ``[lo, hi]`` intervals.
    """
    one = keep_one_per_start(ranges, order, payload)
    return clip_to_next_start(one, bucket_bits=bucket_bits)


def merge_touching(ranges: DataFrame, labels: list[str], bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``(lo, hi, *labels)``: disjoint ranges, with those that touch and share all labels written as one.

    NULL labels are equal to each other.  Rows are compared with their neighbours
    inside each bucket of starts; a summary of one row per bucket, bounded by the key
    width, gives the neighbours across buckets and the end of ranges that span several.
    """
    rows = ranges.select("lo", "hi", *labels).withColumn("_bucket", F.shiftright("lo", bucket_bits))
    inside, buckets = Window.partitionBy("_bucket").orderBy("lo"), Window.orderBy("_bucket")
    rows = rows.withColumn("_before", F.lag(F.struct("hi", *labels)).over(inside))
    last = rows.groupBy("_bucket").agg(F.max_by(F.struct("hi", *labels), "lo").alias("_last"))
    last = last.select("_bucket", F.lag("_last").over(buckets).alias("_earlier"))
    rows = rows.join(F.broadcast(last), "_bucket").withColumn("_before", F.coalesce("_before", "_earlier"))
    goes_on = F.coalesce(F.col("_before.hi") + 1 == F.col("lo"), F.lit(False))
    for label in labels:
        goes_on = goes_on & F.col(f"_before.{label}").eqNullSafe(F.col(label))
    rows = rows.withColumn("_opens", ~goes_on)
    # A merged range is known by the start of its first part: the latest opening at or before a row.
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.when(F.col("_opens"), F.col("lo"))
    rows = rows.withColumn("_start", F.max(opening).over(so_far))
    opened = rows.groupBy("_bucket").agg(F.max("_start").alias("_open"))
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    opened = opened.select("_bucket", F.max("_open").over(earlier).alias("_open"))
    rows = rows.join(F.broadcast(opened), "_bucket").withColumn("_start", F.coalesce("_start", "_open"))
    return rows.groupBy(F.col("_start").alias("lo"), *labels).agg(F.max("hi").alias("hi")).select("lo", "hi", *labels)


def compare_indexes(old: DataFrame, new: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``(lo, hi, old_label, new_label)``: the longest runs of keys whose label differs between two disjoint indexes.

    A NULL label means that an index has no range there.
    """
    edges = [F.explode(F.array(F.col("lo"), F.col("hi") + 1)).alias("lo")]
    points = old.select(*edges).union(new.select(*edges)).distinct().withColumn("hi", F.lit((1 << KEY_BITS) - 1))
    parts = clip_to_next_start(points, bucket_bits=bucket_bits)
    for index, out in ((old, "old_label"), (new, "new_label")):
        parts = range_lookup(parts, "lo", index, {"label": out}, bucket_bits)
    # Merging reads its input several times.
    checkpoint_root(old.sparkSession)
    differing = parts.where(~F.col("old_label").eqNullSafe(F.col("new_label"))).checkpoint()
    return merge_touching(differing, ["old_label", "new_label"], bucket_bits)


def bucketed_index(index: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Copy each disjoint range to every bucket ``key >> bucket_bits`` it spans."""
    span = F.sequence(F.shiftright("lo", bucket_bits), F.shiftright("hi", bucket_bits))
    return index.withColumn("_bucket", F.explode(span))


def size_checked_broadcast(side: DataFrame, max_rows: int | None) -> DataFrame:
    """Broadcast ``side`` only when it is proven to hold at most ``max_rows`` rows.

    Counting reads the side once more, so it is meant for reference data and
    summaries.  Nothing is cached: a cached table would outlive the query and hide
    files that arrive later.  Larger sides are returned as they are, and Spark plans
    a shuffled join (with adaptive skew splitting) instead.
    """
    if max_rows is not None and side.count() <= max_rows:
        return F.broadcast(side)
    return side


def narrowed_bits(most_rows: int, bucket_bits: int = DEFAULT_BUCKET_BITS) -> int:
    """``bucket_bits``, or fewer for an index so large that its buckets would hold many ranges each."""
    return min(bucket_bits, max(KEY_BITS - most_rows.bit_length(), 0))


def lookup_side(
    index: DataFrame | SizedIndex,
    payload: dict[str, str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> tuple[DataFrame, int, bool]:
    """The bucketed index as a join side, the bits of its buckets, and whether it is broadcast.

    It is broadcast only when it is proven to hold at most ``broadcast_rows`` rows,
    by its known bound or else by a count; ``None`` never broadcasts.
    """
    ranges = index.ranges if isinstance(index, SizedIndex) else index

    def side(bits: int) -> DataFrame:
        return bucketed_index(ranges, bits).select(
            F.col("_bucket").alias("_rb"),
            F.col("lo").alias("_rlo"),
            F.col("hi").alias("_rhi"),
            *[F.col(src).alias(dst) for src, dst in payload.items()],
        )

    most = index.most_rows if isinstance(index, SizedIndex) else None
    if broadcast_rows is not None:
        # Disjoint ranges add at most one copy per bucket.
        copied = side(bucket_bits).count() if most is None else most + (1 << (KEY_BITS - bucket_bits))
        if copied <= broadcast_rows:
            return F.broadcast(side(bucket_bits)), bucket_bits, True
        most = copied if most is None else most
    bits = bucket_bits if most is None else narrowed_bits(most, bucket_bits)
    return side(bits), bits, False


def _join_side(facts: DataFrame, key: str | Column, side: DataFrame, bucket_bits: int) -> DataFrame:
    k = col_of(key)
    cond = (F.shiftright(k, bucket_bits) == F.col("_rb")) & (k >= F.col("_rlo")) & (k <= F.col("_rhi"))
    return facts.join(side, cond, "left").drop("_rb", "_rlo", "_rhi")


def range_lookup(
    facts: DataFrame,
    key: str | Column,
    index: DataFrame | SizedIndex,
    payload: dict[str, str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join each fact to the disjoint range containing its key.

    ``index`` has ``lo``, ``hi`` and payload columns; ``payload`` maps index
    column names to output names.  Facts whose key is NULL or in no range get
    NULL payload.  Exactly one output row per fact row.
    """
    side, bits, _ = lookup_side(index, payload, bucket_bits, broadcast_rows)
    return _join_side(facts, key, side, bits)


def range_lookup_aggregate(
    facts: DataFrame,
    key: str,
    index: DataFrame | SizedIndex,
    payload: dict[str, str],
    group: list[str],
    sums: dict[str, str],
    count: str | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Sums and a row count per (looked-up payload, ``group``) of ``facts``.

    ``sums`` maps fact columns to output names; ``count`` names the row
    count.  With a broadcast index each fact is looked up where it is read.
    When the index is too large to broadcast, facts are first aggregated per
    (key, ``group``), map-side, so the shuffled lookup join moves one row per
    distinct key instead of one per fact, and a hot key is reduced before it
    reaches the shuffle.
    """
    side, bits, small = lookup_side(index, payload, bucket_bits, broadcast_rows)
    outputs = list(payload.values())
    if small:
        joined = _join_side(facts, key, side, bits)
        aggs = [F.sum(src).alias(dst) for src, dst in sums.items()]
        if count:
            aggs.append(F.count(F.lit(1)).alias(count))
        return joined.groupBy(*outputs, *group).agg(*aggs)
    partial = facts.groupBy(key, *group).agg(
        *[F.sum(src).alias(f"_s_{i}") for i, src in enumerate(sums)], F.count(F.lit(1)).alias("_rows")
    )
    joined = _join_side(partial, key, side, bits)
    aggs = [F.sum(f"_s_{i}").alias(dst) for i, dst in enumerate(sums.values())]
    if count:
        aggs.append(F.sum("_rows").alias(count))
    return joined.groupBy(*outputs, *group).agg(*aggs)
