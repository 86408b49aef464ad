"""Pack tokenized documents into training sequences of several context lengths.

Context lengths are tiers, each half the one above.  A document first fills
whole sequences of the longest tier; its remainder is routed to the shortest
tier that holds it.  Each tier opens a sequence per remainder, and the gap
behind it is filled with remainders of shorter tiers, cut where the gap ends.
What a task has left at its end is cut into full sequences of falling length,
so no sequence needs padding.

Sequences are numbered tier by tier across all tasks and dealt to steps in that order,
so that every step of a tier, but for its last, holds the same number of tokens.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from salesgeo.llm.steps import written
from salesgeo.llm.tokens import crc32_of, default_tokenizer, encoder_for

CONTEXT = 2048
TIERS = (2048, 1024, 512, 256)
END_ID = 1
#: Tokens in one training step of any tier.
STEP_TOKENS = 524_288
#: Remainders a task holds back while it looks for gaps to fill.
HELD_BACK = 20_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context long, task long, place long"
)

#: A piece of a document: (doc_id, start, ids as bytes, tokens of the document).
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Packs pieces of one task into sequences; ``take`` returns what is finished."""

    def __init__(self, tiers: tuple[int, ...], task: int) -> None:
        self.tiers, self.task = sorted(tiers, reverse=True), task
        self.waiting: dict[int, deque[Piece]] = {t: deque() for t in self.tiers}
        self.done: list[tuple] = []
        self.closed: Counter[int] = Counter()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        longest, total = self.tiers[0], len(ids) // 4
        whole = total - total % longest
        for start in range(0, whole, longest):
            self._close(longest, [(doc_id, start, ids[4 * start : 4 * (start + longest)], total)])
        if total > whole:
            self._wait((doc_id, whole, ids[4 * whole :], total))

    def held(self) -> int:
        return sum(map(len, self.waiting.values()))

    def pack(self) -> None:
        """Give every waiting piece a sequence, longest tier first."""
        for tier in self.tiers:
            while self.waiting[tier]:
                pieces, room = [], tier
                piece = self.waiting[tier].popleft()
                while piece:
                    doc_id, start, ids, total = piece
                    pieces.append((doc_id, start, ids[: 4 * room], total))
                    if len(ids) > 4 * room:
                        self._wait((doc_id, start + room, ids[4 * room :], total))
                    room -= len(pieces[-1][2]) // 4
                    piece = self._filler(tier) if room else None
                self._settle(tier, pieces, tier - room)

    def _wait(self, piece: Piece) -> None:
        self.waiting[min(t for t in self.tiers if 4 * t >= len(piece[2]))].append(piece)

    def _filler(self, tier: int) -> Piece | None:
        """A piece of the nearest shorter tier, or of this one when none is shorter."""
        return next((self.waiting[t].popleft() for t in [*(t for t in self.tiers if t < tier), tier] if self.waiting[t]), None)

    def _settle(self, tier: int, pieces: list[Piece], used: int) -> None:
        """Close a sequence; one that nothing could fill is cut into full ones of shorter tiers and a last short one."""
        while used and used < tier:
            tier = next((t for t in self.tiers if t <= used), 1 << (used.bit_length() - 1))
            now, room = [], tier
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                now.append((doc_id, start, ids[: 4 * room], total))
                if len(ids) > 4 * room:
                    pieces.insert(0, (doc_id, start + room, ids[4 * room :], total))
                room -= len(now[-1][2]) // 4
            self._close(tier, now)
            used -= tier
        if pieces:
            self._close(tier, pieces)

    def _close(self, tier: int, pieces: list[Piece]) -> None:
        at, sequence = 0, (self.task << 33) + self.closed.total()
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.done.append((doc_id, start, length, crc32_of(ids), total, sequence, at, tier, self.task, self.closed[tier]))
            at += length
        self.closed[tier] += 1

    def take(self) -> pa.RecordBatch:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        columns = list(zip(*self.done)) or [()] * len(names)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _steps(packed: DataFrame, step_tokens: int) -> DataFrame:
    """``packed`` with ``step_id`` in place of each sequence's task and place there."""
    counts = packed.groupBy("context", "task").agg((F.max("place") + 1).alias("n"))
    earlier = Window.partitionBy("context").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task and context length.
    before = F.broadcast(counts.select("context", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    step = F.floor((F.col("before") + F.col("place")) * F.col("context") / step_tokens).cast("long")
    return packed.join(before, ["context", "task"]).select(*packed.drop("task", "place").columns, step.alias("step_id"))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: tuple[int, ...] = TIERS,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
    special: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Every id of a document, and ``end_id`` after them, lies in exactly one piece.
    ``context`` is the length of the sequence and ``step_id`` the training step,
    within its context length, that the sequence belongs to.  Null or empty text
    gives a piece of one id.  Repeated rows are packed as often as they occur.
    ``tiers`` must be powers of two.  With ``special``, names of special tokens in a text
    become these tokens.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer_path, special), np.array([end_id], "<u4").tobytes()
        packer = Packer(tiers, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), encoder.encode(text.as_py()) + end)
                if packer.held() >= HELD_BACK:
                    packer.pack()
                if len(packer.done) > 50_000:
                    yield packer.take()
        packer.pack()
        yield packer.take()

    # Written once, so that the numbers given to sequences hold whatever is computed again.
    packed = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA), "packed")
    return _steps(packed, step_tokens)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
