"""Address prefixes that stand out: heavy spenders, and networks that many buyers share.

Both work on one row per address or /24 network, so a busy address is reduced before it moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgeo.session import checkpoint_root

ADDRESS_BITS = 32
SHORTEST_PREFIX = 8
#: Prefixes are judged inside one such network at a time: at most 65,536 addresses, whatever the input.
BLOCK_PREFIX = 16

_NODES = "start bigint, prefix int, own double, sales double, purchases bigint, reported boolean"


def judge_prefixes(nodes: pd.DataFrame, longest: int, shortest: int, least: float) -> pd.DataFrame:
    """Reported prefixes of whole networks, then what none of them explains, per network of length ``shortest``.

    ``nodes`` are networks of length ``longest`` in address order (``start``, ``own``, ``sales``,
    ``purchases``).  Each step judges them, then joins neighbours into networks one bit shorter.
    """
    found = []
    start, own, sales, purchases = (nodes[c].to_numpy() for c in ("start", "own", "sales", "purchases"))

    def rows(keep: np.ndarray, prefix: int, reported: bool) -> pd.DataFrame:
        columns = {"start": start[keep], "prefix": prefix, "own": own[keep], "sales": sales[keep], "purchases": purchases[keep]}
        return pd.DataFrame(columns | {"reported": reported})

    for prefix in range(longest, shortest - 1, -1):
        size = 1 << (ADDRESS_BITS - prefix)
        start = start // size * size
        first = np.flatnonzero(np.diff(start, prepend=-1))
        start, own, sales, purchases = start[first], *(np.add.reduceat(c, first) for c in (own, sales, purchases))
        heavy = (own > 0) & (own >= least)
        found.append(rows(heavy, prefix, True))
        own = np.where(heavy, 0.0, own)
    return pd.concat([*found, rows(np.ones(len(start), bool), shortest, False)])


def heavy_prefixes(sales: DataFrame, share: float) -> DataFrame:
    """``(start, prefix, own, sales, purchases)`` of the prefixes that hold at least ``share`` of all sales by themselves.

    ``sales`` has ``ip`` (0 to 2^32-1) and a finite ``price``.  What a reported longer prefix
    explains does not count for the shorter ones around it.
    """
    checkpoint_root(sales.sparkSession)
    addresses = sales.groupBy(F.col("ip").alias("start")).agg(F.sum("price").alias("sales"), F.count(F.lit(1)).alias("purchases"))
    addresses = addresses.select("start", F.col("sales").alias("own"), "sales", "purchases").checkpoint()
    least = share * (addresses.agg(F.sum("sales")).first()[0] or 0.0)

    def judged(nodes: DataFrame, longest: int, within: int, shortest: int) -> DataFrame:
        """Judge whole networks of length ``within``: they lie in one task each, in address order."""
        block = 1 << (ADDRESS_BITS - within)

        def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = []
            for batch in batches:
                blocks = batch["start"].to_numpy() // block
                done = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
                if done or (held and len(blocks) and held[-1]["start"].iloc[-1] // block != blocks[0]):
                    yield judge_prefixes(pd.concat([*held, batch[:done]]), longest, shortest, least)
                    held = []
                held.append(batch[done:])
            if sum(map(len, held)):
                yield judge_prefixes(pd.concat(held), longest, shortest, least)

        placed = nodes.repartition(F.shiftright("start", ADDRESS_BITS - within)).sortWithinPartitions("start")
        return placed.mapInPandas(judge, _NODES)

    in_blocks = judged(addresses, ADDRESS_BITS, BLOCK_PREFIX, BLOCK_PREFIX).checkpoint()
    left = in_blocks.where("not reported").select("start", "own", "sales", "purchases")
    around = judged(left, BLOCK_PREFIX - 1, SHORTEST_PREFIX, SHORTEST_PREFIX)
    return in_blocks.unionByName(around).where("reported").drop("reported")


def shared_networks(addresses: DataFrame, least: int, key: str = "ip") -> DataFrame:
    """``(_n18, _held24, _wider)``: which networks hide their addresses, in one row per /18 network that has any.

    Bit ``i`` of ``_held24`` tells whether its ``i``-th /24 network does; ``_wider`` is 16, 8 or
    NULL for addresses in the others.  There are at most 2^18 rows, whatever the input.
    """
    checkpoint_root(addresses.sparkSession)
    keys = addresses.where(F.col(key).between(0, (1 << ADDRESS_BITS) - 1)).select(key).distinct()
    nets = keys.groupBy(F.shiftright(key, 8).alias("_n24")).agg(F.count(F.lit(1)).alias("_addresses"))
    enough = F.col("_addresses") >= least
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("_n24") % 64).cast("int"))
    left = nets.groupBy(F.shiftright("_n24", 6).alias("_n18")).agg(
        F.bit_or(F.when(enough, bit).otherwise(0)).alias("_held24"), F.sum(F.when(enough, 0).otherwise(F.col("_addresses"))).alias("_left")
    )
    left = left.checkpoint().withColumn("_wider", F.lit(None).cast("int"))
    for prefix in (16, 8):
        inside = Window.partitionBy(F.shiftright("_n18", 18 - prefix))
        hidden = F.col("_wider").isNull() & (F.sum("_left").over(inside) >= least)
        left = left.withColumn("_wider", F.when(hidden, prefix).otherwise(F.col("_wider")))
        left = left.withColumn("_left", F.when(F.col("_wider").isNull(), F.col("_left")).otherwise(0))
    return left.drop("_left")


def with_shared_network(
    rows: DataFrame, least: int, key: str = "ip", out: str = "network_prefix", addresses: DataFrame | None = None
) -> DataFrame:
    """Add ``out``: 24, 16 or 8, the longest prefix whose network hides ``key`` among ``least`` addresses; else NULL.

    A network counts only the addresses that no longer prefix has taken.  Keys outside
    0 to 2^32-1 and NULL get NULL.  ``addresses`` may name a source of the same keys that is
    cheaper to read than ``rows``, repeats allowed.
    """
    networks = shared_networks(rows if addresses is None else addresses, least, key)
    valid = F.col(key).between(0, (1 << ADDRESS_BITS) - 1)
    joined = rows.join(F.broadcast(networks), F.when(valid, F.shiftright(key, 14)) == F.col("_n18"), "left")
    held = F.call_function("shiftright", F.col("_held24"), (F.shiftright(key, 8) % 64).cast("int")) % 2 != 0
    return joined.withColumn(out, F.when(held, 24).otherwise(F.col("_wider"))).drop("_n18", "_held24", "_wider")


def network_start(key: str, prefix: str) -> Column:
    """The first address of the network of length ``prefix`` around ``key``."""
    free = F.lit(ADDRESS_BITS) - F.col(prefix)
    return F.call_function("shiftleft", F.call_function("shiftright", F.col(key), free), free)
