"""Remove long passages that occur earlier in the corpus, to the byte.

Repeated strings are found by bucket-pointer refinement, the way suffix arrays are
built: suffixes start in buckets of equal short prefixes, and a bucket is refined by
the buckets that its members have further on, so the compared length doubles each time.
Buckets are named by 64-bit hashes, so a task refines its own text alone, up to strings
of the full length.

Few of all suffixes have to be sorted together.  Each string of full length is filed
under the smallest 32-byte bucket within it; consecutive strings with the same one
form a run.  Runs are sorted by that anchor and by the bucket of the whole run:

- a run whose text came earlier is repeated as a whole;
- where an anchor has runs of different text, their strings are compared one by one;
- all others are unique.

Repeats inside a batch of documents are settled before anything is shuffled, so a
passage that very many documents share sends few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from salesgeo.llm.steps import written

#: Bytes of a string that counts as repeated, and of the buckets that anchor it.
LENGTH = 100
ANCHOR = 32
#: Bytes of a document that are worked on at a time.
CHUNK = 1 << 19

_POSITION = np.uint64((1 << 20) - 1)
_BYTE_NAMES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
_HERE, _LATER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def refine(buckets: np.ndarray, later: int) -> np.ndarray:
    """Buckets of the strings made of each string and the one ``later`` bytes on."""
    joint = buckets[:-later] * _HERE + buckets[later:]
    joint ^= joint >> np.uint64(29)
    joint *= _LATER
    return joint


def buckets(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start in ``text``, the buckets of ``ANCHOR`` and of ``LENGTH`` bytes from there."""
    now, size, anchor = _BYTE_NAMES[text], 1, None
    while 2 * size <= LENGTH:
        now, size = refine(now, size), 2 * size
        anchor = now if size == ANCHOR else anchor
    return anchor, refine(now, LENGTH - size) if size < LENGTH else now


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def runs(text: np.ndarray) -> np.ndarray:
    """``(anchor, bucket, first start, further starts)`` columns for the strings of ``text``."""
    parts = []
    for offset in range(0, max(0, len(text) - LENGTH + 1), CHUNK):
        anchor, full = buckets(text[offset : offset + CHUNK + LENGTH - 1])
        # The position in the low bits makes the first of equal anchors win and tells where it is.
        marked = (anchor & ~_POSITION) | np.arange(len(anchor), dtype=np.uint64)
        place = (_sliding_least(marked, LENGTH - ANCHOR + 1) & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.append(first[1:] - 1, len(place) - 1)
        whole = (full[first] * _HERE + full[last]) * _LATER + (last - first).astype(np.uint64)
        parts.append(np.stack([anchor[place[first]].view(np.int64), whole.view(np.int64), first + offset, last - first]))
    return np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), np.int64)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_py() or b"", np.uint8)


def corpus_runs(texts: DataFrame) -> DataFrame:
    """``(anchor, bucket, doc_id, start, more, known)`` for ``texts(doc_id, text)`` with binary text.

    Of the runs of a batch with the same text only the earliest stays comparable; the
    others are ``known`` to be repeated and get an anchor of their own.  ``more`` is the
    number of starts after the first.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(_bytes(t)) for t in batch.column(1)]
            anchor, bucket, start, more = np.concatenate([*found, np.zeros((4, 0), np.int64)], axis=1)
            doc_id = np.repeat(np.asarray(batch.column(0)), [f.shape[1] for f in found])
            order = np.lexsort((start, doc_id, bucket))
            anchor, bucket, start, more, doc_id = (x[order] for x in (anchor, bucket, start, more, doc_id))
            new = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
            lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            known = (doc_id != doc_id[lead]) | (start != start[lead])
            anchor = np.where(known, (doc_id.view(np.uint64) * _HERE + start.view(np.uint64) * _LATER).view(np.int64), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor, bucket, doc_id, start.astype(np.int32), more.astype(np.int32), known)],
                ["anchor", "bucket", "doc_id", "start", "more", "known"],
            )

    return texts.where("doc_id is not null").mapInArrow(scan, "anchor long, bucket long, doc_id long, start int, more int, known boolean")


def repeated_runs(found: DataFrame) -> DataFrame:
    """``(doc_id, start, more, whole)``: runs repeated as a ``whole``, and those to compare string by string."""
    within = Window.partitionBy("anchor").orderBy("bucket", "doc_id", "start")
    every = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = found.select(
        "*", F.lag(F.struct("bucket", "doc_id", "start")).over(within).alias("before"), F.min("bucket").over(every).alias("least"), F.max("bucket").over(every).alias("most")
    )
    # A repeated row of the same document is no earlier occurrence.
    again = (F.col("before.doc_id") == F.col("doc_id")) & (F.col("before.start") == F.col("start"))
    whole = F.col("known") | F.coalesce((F.col("before.bucket") == F.col("bucket")) & ~again, F.lit(False))
    return ranked.select("doc_id", "start", "more", whole.alias("whole"), (F.col("least") != F.col("most")).alias("mixed")).where("whole or mixed").drop("mixed")


def kept_bytes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """``(bytes removed, spans removed, rest)`` when the given intervals are cut out."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    if not len(starts):
        return 0, 0, text.tobytes()
    new = np.append(True, starts[1:] > reach[:-1])
    starts, ends = starts[new], np.append(reach[:-1][new[1:]], reach[-1])
    rest = b"".join(text[a:b].tobytes() for a, b in zip(np.append(0, ends), np.append(starts, len(text))))
    return len(text) - len(rest), len(starts), rest


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    A byte is removed if a string of ``LENGTH`` bytes that covers it also starts earlier:
    in a document with a smaller ``doc_id``, or earlier in its own.  ``kept`` is the rest as
    UTF-8 bytes (a cut may fall inside a character), or with ``digest`` only its SHA-256,
    so that fewer texts are written between the steps.  Null text is empty.  Rows that repeat
    a ``doc_id`` are one document and get the same result; rows without one stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    listed = written(repeated_runs(corpus_runs(texts)), "repeated-runs").groupBy(F.col("doc_id").alias("run_doc_id")).agg(
        F.collect_set(F.struct("start", "more", "whole")).alias("runs")
    )
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def outcome(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
        removed, spans, rest = kept_bytes(text, starts, ends)
        return removed, spans, hashlib.sha256(rest).digest() if digest else rest

    def lists(column: pa.Array, *fields: str) -> Iterator[list[np.ndarray]]:
        edges, values = np.asarray(column.offsets), column.values
        columns = [np.asarray(values.field(f)) if fields else np.asarray(values) for f in fields or ("",)]
        for a, b, there in zip(edges[:-1].tolist(), edges[1:].tolist(), column.is_valid().to_pylist()):
            yield [c[a:b] if there else c[:0] for c in columns]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut documents whose runs are all settled; for others pass on the text and the strings to compare."""
        for batch in batches:
            rows = []
            for doc_id, scalar, (start, more, whole) in zip(batch.column(0), batch.column(1), lists(batch.column(2), "start", "more", "whole")):
                text, whole = _bytes(scalar), whole.astype(bool)
                open_starts = np.concatenate([np.arange(s, s + m + 1) for s, m in zip(start[~whole], more[~whole])] + [np.zeros(0, np.int64)]).astype(np.int64)
                start, end = start[whole].astype(np.int64), (start + more)[whole].astype(np.int64) + LENGTH
                if len(open_starts):
                    strings = np.concatenate([buckets(text[s : s + LENGTH + m])[1] for s, m in _stretches(open_starts)])
                    rows.append((doc_id.as_py(), len(text), None, None, text.tobytes(), start, end, open_starts, strings.view(np.int64)))
                else:
                    rows.append((doc_id.as_py(), len(text), *outcome(text, start, end), None, None, None, None))
            types = [pa.int64()] * 4 + [pa.binary()] + [pa.list_(pa.int64())] * 4
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*names, "starts", "ends", "open", "strings"])

    joined = texts.join(listed, F.col("doc_id") == F.col("run_doc_id"), "left").select("doc_id", "text", "runs")
    settled = written(joined.mapInArrow(settle, f"{schema}, starts array<long>, ends array<long>, open array<long>, strings array<long>"), "settled-documents")

    strings = settled.where("open is not null").select("doc_id", F.explode(F.arrays_zip("open", "strings")).alias("s")).select(
        "doc_id", F.col("s.open").alias("start"), F.col("s.strings").alias("string")
    )
    places = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places"))
    first = written(places.where("places > 1").drop("places"), "first-places")
    again = strings.join(first, "string").where(F.struct("doc_id", "start") != F.col("first"))
    repeated = written(again.groupBy(F.col("doc_id").alias("found_doc_id")).agg(F.collect_set("start").alias("found")), "repeated-strings")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = []
            for text, (start,), (end,), (found,) in zip(batch.column(2), *map(lists, batch.columns[3:])):
                cut.append(outcome(_bytes(text), np.append(start, found), np.append(end, found + LENGTH)))
            columns = list(zip(*cut)) or [()] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns, [pa.int64(), pa.int64(), pa.binary()])], names)

    compared = settled.where("open is not null").join(repeated, F.col("doc_id") == F.col("found_doc_id"), "left")
    done = compared.select("doc_id", "n_bytes", "kept", "starts", "ends", "found").mapInArrow(finish, schema)
    return settled.where("open is null").select(*names).unionByName(done)


def _stretches(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive numbers in ``starts`` as ``(first, how many more)``."""
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    for part in np.split(starts, cuts):
        yield int(part[0]), len(part) - 1


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` without passages that came earlier."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), digest=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256")
    )
