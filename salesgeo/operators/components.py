"""Connected components of a link table, by alternating star contractions.

Each round rewires every node to the smallest node it can see, first over its
larger neighbours and then over its smaller ones, until the links form stars.
Rounds are joins and partial aggregations, so neither a component nor a busy
node ever has to fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesgeo.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reachable."""
    checkpoint_root(links.sparkSession)
    edges = _downward(links).checkpoint()
    mark = _mark(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = _mark(edges)
        if now == mark:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        mark = now


def _downward(links: DataFrame) -> DataFrame:
    """Links as distinct ``(hi, lo)`` pairs with ``hi > lo``."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _mark(edges: DataFrame) -> tuple:
    """A row count and order-free checksum that tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node in its neighbourhood."""
    lowest = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    hub = edges.join(lowest, edges.lo == lowest.node, "left")
    return hub.select("hi", F.coalesce("least", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    hub = edges.join(lowest, edges.hi == lowest.node)
    pairs = hub.select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("p"))
    return pairs.select("p.hi", "p.lo").where("hi <> lo").distinct()
