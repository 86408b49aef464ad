"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Rows lie in blocks.  A block keeps a list per dimension, sorted by that component.  For an
anchor, Fagin's threshold algorithm reads all lists from the end that its component's sign
favours, and scores every row it meets in full.  What the lists still hold next bounds
the score of all rows not met yet.  It stops once that bound is strictly below the last
score that each wanted window of scores needs, so no better row and no tie is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from salesgeo.session import checkpoint_root

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these hundredths of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
#: Rows and anchors per block, and rows below which a block isn't split over more cores.
BLOCK_ROWS = 50_000
LEAST_ROWS = 1_000
#: Entries first read from each list; every further read doubles them.
FIRST_DEPTH = 64

_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


class SortedLists:
    """The rows of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], np.ascontiguousarray(vectors[by_id])
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.largest = np.abs(self.vectors).max(initial=0)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window ``(least, most)`` of scores, the first ``k`` rows among ``wanted``, best score first.

        Returns row numbers with their scores, of equal scores the smallest id first.
        """
        rows, dims = len(self.ids), np.flatnonzero(anchor)
        weights, falls = anchor[dims], anchor[dims] > 0
        lists = self.order[dims]
        # Floating-point sums of integers below 2^53 are exact, and much faster.
        exact = float(self.largest) * float(np.abs(anchor).max(initial=0)) * max(1, len(anchor)) < 2**53
        kind = np.float64 if exact else np.int64
        met, depth, read = np.zeros(rows, bool), 0, FIRST_DEPTH
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            upto = min(rows, depth + read)
            if len(dims):
                fresh = np.zeros(rows, bool)
                fresh[lists[falls, rows - upto : rows - depth]] = True
                fresh[lists[~falls, depth:upto]] = True
            else:
                fresh, upto = np.ones(rows, bool), rows
            new = np.flatnonzero(fresh & ~met & wanted)
            met |= fresh
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, (self.vectors[new].astype(kind) @ anchor.astype(kind)).astype(np.int64)])
            best = np.lexsort((found, -scores))
            found, scores = found[best], scores[best]
            # Windows are runs of the falling scores.
            starts = np.searchsorted(-scores, [-most for _, most in windows], "left")
            stops = np.searchsorted(-scores, [-least for least, _ in windows], "right")
            if upto == rows:
                break
            ahead = self.vectors[np.where(falls, lists[:, rows - upto - 1], lists[:, upto]), dims]
            bound = int(ahead @ weights)
            needed = [scores[a + k - 1] if b - a >= k else least for (least, _), a, b in zip(windows, starts, stops)]
            if all(bound < score for score in needed):
                break
            depth, read = upto, 2 * read
        return [np.stack([found[a : min(b, a + k)], scores[a : min(b, a + k)]]) for a, b in zip(starts, stops)]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    joined = lists.combine_chunks()
    lengths = joined.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(joined), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = joined.flatten().to_numpy()
    return out


def _search_blocks(rows: DataFrame, anchors: DataFrame, total: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of every block for each window of each anchor.

    Every block of anchors meets every block of rows in a task of its own.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_rows = max(total // BLOCK_ROWS + 1, min(cores, total // LEAST_ROWS + 1))
    n_anchors = total // BLOCK_ROWS + 1 if total > BLOCK_ROWS else 1

    def blocks(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (left, right))
            lists = SortedLists(left["vec_id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], width))
            targets = right["windows"].to_pylist()
            for anchor_id, label, vector, windows in zip(right["vec_id"].to_pylist(), right["label"].to_pylist(), _matrix(right["vector"], width), targets):
                wanted = (lists.labels == label) & (lists.ids != anchor_id) if same_label else lists.labels != label
                found = lists.search(vector, wanted, [(w["least"], w["most"]) for w in windows], k)
                for window, (at, scores) in zip(windows, found):
                    out += [(anchor_id, window["id"], window["score"], other, score) for other, score in zip(lists.ids[at].tolist(), scores.tolist())]
        names = [part.split()[0] for part in _FOUND.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 5)], names)

    left = blocks(rows, "_rows", n_rows, "_anchors", n_anchors).groupBy("_rows", "_anchors")
    # Anchors are rows too; new names keep the two sides apart.
    anchors = anchors.toDF(*anchors.columns)
    right = blocks(anchors, "_anchors", n_anchors, "_rows", n_rows).groupBy("_rows", "_anchors")
    return left.cogroup(right).applyInArrow(search, _FOUND)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Rows with a null in one of them, or
    with a null or non-finite component, take no part; of rows that repeat a ``vec_id`` the one
    with the least label, then the least vector, does.  Shorter vectors count as filled with
    zeros.  An anchor's positives are its best rows of the same label, and its negatives for
    each positive the best rows of other labels in a window of scores below that of the
    positive; equal scores go by ``vec_id``.  An anchor without positives has no rows.
    Scores must fit in 64 bits.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), anchors.alias("_anchor"))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "_anchor")).alias("r"))
    rows = one.select("vec_id", "r.*").checkpoint()
    total = rows.count()
    asked, rows = rows.where("_anchor").drop("_anchor"), rows.drop("_anchor")

    any_score = F.struct(F.lit(-(2**62)).alias("least"), F.lit(2**62).alias("most"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))
    found = _search_blocks(rows, asked.withColumn("windows", F.array(any_score)), total, positives, same_label=True)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    own = found.withColumn("_at", F.row_number().over(best)).where(F.col("_at") <= positives)
    # 100 * score is compared in whole numbers: the least and the most score that fit.
    least = F.ceil(F.col("score") * LEAST_PERCENT / F.lit(100).cast("decimal(20,0)")).cast("long")
    most = F.floor(F.col("score") * MOST_PERCENT / F.lit(100).cast("decimal(20,0)")).cast("long")
    window = F.struct(least.alias("least"), most.alias("most"), F.col("other_id").alias("id"), "score")
    # Negative scores have no window: their least is above their most.
    own = own.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))

    found = _search_blocks(rows, asked.join(own, "vec_id"), total, negatives, same_label=False)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
