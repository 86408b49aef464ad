"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A fingerprint condenses the word shingles of a document into 64 bits; documents
whose fingerprints differ in few bits are near copies.  To find all such pairs,
a tree of vantage points cuts the fingerprints into shards: a node sends what
lies within its radius one way and the rest the other way.  By the triangle
inequality only fingerprints at most ``max_bits`` beyond a radius can have a
partner inside it, so only those are sent both ways.  Each shard is then searched
by the same rule, so no pair is missed and no shard needs another one.

Copies of one fingerprint travel as one row, and a shard returns a spanning set
of links instead of all its pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesgeo.operators.components import connected_components
from salesgeo.session import checkpoint_root

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints per shard that the tree aims at, and the most shards it is grown to.
SHARD_ROWS = 20_000
MOST_SHARDS = 16_384
#: Fingerprints sampled for each shard to place vantage points and radii.
SAMPLED_PER_SHARD = 32
#: Below this size a part of a shard is compared pair by pair.
DIRECT_ROWS = 512


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words of UTF-8 text; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` per row, the fingerprint as a signed 64-bit integer."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        per_batch, "doc_id long, fingerprint long"
    )


class VantageTree:
    """Cuts 64-bit fingerprints into shards so that close pairs always share one."""

    def __init__(self, sample: np.ndarray, shards: int, max_bits: int) -> None:
        self.max_bits, self.leaves = max_bits, 0
        self.root = self._grow(sample, shards)

    def _grow(self, sample: np.ndarray, shards: int):
        cut = best_cut(sample, self.max_bits) if shards > 1 else None
        if cut is None:
            self.leaves += 1
            return self.leaves - 1
        vantage, radius = cut
        inside = np.bitwise_count(sample ^ vantage) <= radius
        share = min(shards - 1, max(1, round(shards * inside.mean())))
        return vantage, radius, self._grow(sample[inside], share), self._grow(sample[~inside], shards - share)

    def shards(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(shard, indices into values)`` for every shard that values belong to."""
        todo = [(self.root, np.arange(len(values)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                yield node, rows
            elif len(rows):
                vantage, radius, inner, outer = node
                distance = np.bitwise_count(values[rows] ^ vantage)
                todo.append((inner, rows[distance <= radius + self.max_bits]))
                todo.append((outer, rows[distance > radius]))


def best_cut(values: np.ndarray, max_bits: int, tried: int = 8) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that send the fewest values both ways, each side keeping a fifth or more."""
    best = None
    for vantage in values[:: max(1, len(values) // tried)][:tried]:
        inside = np.cumsum(np.bincount(np.bitwise_count(values ^ vantage), minlength=65 + max_bits)) / max(1, len(values))
        for radius in np.flatnonzero((inside[:65] >= 0.2) & (inside[:65] <= 0.8)):
            twice = inside[radius + max_bits] - inside[radius]
            cost = inside[radius] * (inside[radius] + 2 * twice) + (1 - inside[radius]) ** 2
            if twice < 0.5 and (best is None or cost < best[0]):
                best = cost, vantage, int(radius)
    return best and best[1:]


def close_pairs(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct ``values`` at most ``max_bits`` apart; a pair may come more than once."""
    todo = [np.arange(len(values))]
    while todo:
        rows = todo.pop()
        cut = best_cut(values[rows], max_bits) if len(rows) > DIRECT_ROWS else None
        if cut is None:
            yield from _compare(values, rows, max_bits)
        else:
            distance = np.bitwise_count(values[rows] ^ cut[0])
            todo += [rows[distance <= cut[1] + max_bits], rows[distance > cut[1]]]


def _compare(values: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair by pair; a dense part too large for that is searched by flipping bits instead."""
    own = values[rows]
    if len(rows) > 65_536 and max_bits <= 2:
        order = np.argsort(own)
        ranked = own[order]
        bits = [np.uint64(1 << i) for i in range(64)]
        for flip in [*bits[: 64 * (max_bits > 0)], *(a | b for i, a in enumerate(bits[: 64 * (max_bits > 1)]) for b in bits[:i])]:
            at = np.minimum(np.searchsorted(ranked, own ^ flip), len(own) - 1)
            found = np.flatnonzero(ranked[at] == own ^ flip)
            yield rows[found], rows[order[at[found]]]
        return
    for start in range(0, len(rows), 256):
        i, j = np.nonzero(np.bitwise_count(own[start : start + 256, None] ^ own[None, start:]) <= max_bits)
        keep = i < j
        yield rows[start + i[keep]], rows[start + j[keep]]


def spanning_links(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` items the smallest item its pairs connect it to."""
    root = np.arange(size)
    for a, b in pairs:
        while len(apart := np.flatnonzero(root[a] != root[b])):
            a, b = a[apart], b[apart]
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root != root[root]).any():
                root = root[root]
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between nodes whose fingerprints are at most ``max_bits`` apart.

    ``distinct`` has one ``(fingerprint, node)`` row per fingerprint.  The links of
    a shard connect what its pairs connect, without listing every pair.
    """
    total = distinct.count()
    shards = min(MOST_SHARDS, total // SHARD_ROWS + 1)
    share = min(1.0, shards * SAMPLED_PER_SHARD * 8 / max(1, total))
    sample = distinct.select("fingerprint").sample(share, seed=7).limit(shards * SAMPLED_PER_SHARD * 16).toPandas()
    tree = VantageTree(np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64), shards, max_bits)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, rows in tree.shards(frame["fingerprint"].to_numpy().view(np.uint64)):
                yield frame.iloc[rows].assign(shard=shard)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node")
        nodes = frame["node"].to_numpy()
        root = spanning_links(len(nodes), close_pairs(frame["fingerprint"].to_numpy().view(np.uint64), max_bits))
        tied = np.flatnonzero(root != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[tied], "b": nodes[root[tied]]})

    dealt = distinct.select("fingerprint", "node").mapInPandas(deal, "fingerprint long, node long, shard int")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits.  Documents without words have fingerprint zero and
    link like any other.  Rows that repeat a ``doc_id`` are one document; rows
    without ``doc_id`` link nothing and take the component of their fingerprint.
    """
    checkpoint_root(docs.sparkSession)
    own = fingerprints(docs, shingle_words).checkpoint()
    distinct = own.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    components = connected_components(fingerprint_links(distinct, max_bits))
    groups = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each group; rows without ``doc_id`` stay."""
    later = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
