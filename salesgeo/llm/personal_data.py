"""Find and remove personal data, and terms that give it away.

Addresses, card and phone numbers are found by their form.  They are the protected
entities.  A word that shares documents with one of them can be as telling as the entity
itself: if the corpus shows that it hardly occurs without that entity, it discloses it.
Disclosure is the pointwise mutual information of word and entity as a share of the
entity's own information; words above a threshold are removed wherever they occur.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesgeo.llm.filters import MembershipFilter
from salesgeo.llm.steps import written
from salesgeo.session import checkpoint_root

#: Kinds in the order in which spans are listed, with what replaces them.
KINDS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": "<TERM>"}
#: Documents, near copies counted once, that a word must share with the entity, and the disclosure that removes it.
LEAST_CONTEXTS = 3
LEAST_DISCLOSURE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starts with a digit that follows none; with the look-behind first, the search would stop at every character.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")

#: Smallest hashes of a text's three-word sequences; near copies agree on all hashes of at least one band.
BANDS, BAND_HASHES = 6, 4
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 63, size=BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: A span of a text: (kind, start, end) in characters, end exclusive.
Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` outwards, so a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0") or "0"
    return len(part) <= 3 and int(part) <= 255


def entities(text: str) -> list[Span]:
    """Personal data in ``text`` by kind, then place; spans of different kinds may overlap."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def _blanked(text: str) -> str:
    """``text`` with spaces in place of its entities."""
    parts, done = [], 0
    for start, end in sorted(span[1:] for span in entities(text)):
        if end > done:
            start = max(start, done)
            parts += [text[done:start], " " * (end - start)]
            done = end
    return "".join(parts) + text[done:]


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.lower()) >> 1


def _terms(text: str) -> np.ndarray:
    """Hashes of the different words outside entities."""
    return np.array(list(set(map(_hash, set(_WORD.findall(_blanked(text)))))), np.int64)


class _Screen:
    """Looks words up in a filter and remembers the answers, as most words come again."""

    REMEMBERED = 500_000

    def __init__(self, terms: MembershipFilter) -> None:
        self.terms, self.absent, self.hashes = terms, set(), {}

    def __call__(self, text: str) -> dict[str, int]:
        """The different words of ``text`` that the filter may hold, with their hashes."""
        words = set(_WORD.findall(text)) - self.absent
        new = [w for w in words if w not in self.hashes]
        hashes = np.fromiter(map(_hash, new), np.int64, len(new))
        may = self.terms.may_hold(hashes)
        self.hashes.update((new[i], int(hashes[i])) for i in np.flatnonzero(may))
        self.absent.update(new[i] for i in np.flatnonzero(~may))
        found = {w: self.hashes[w] for w in words if w in self.hashes}
        if len(self.absent) + len(self.hashes) > self.REMEMBERED:
            self.absent, self.hashes = set(), {}
        return found


def _bands(text: str) -> list[int]:
    words = np.array([0, *map(_hash, _WORD.findall(text)), 0], np.uint64)
    if len(words) < 3:
        return [0] * BANDS
    mixed = (words[:-2] * _MULTIPLIERS[0] + words[1:-1]) * _MULTIPLIERS[1] + words[2:]
    mixed ^= mixed >> np.uint64(31)
    least = np.array([(mixed * m).min() for m in _MULTIPLIERS], np.uint64).reshape(BANDS, BAND_HASHES)
    return [xxhash.xxh64_intdigest(band.tobytes()) >> 1 for band in least]


def _rare_enough(total: Column, of_entity: Column) -> Column:
    """Whether a word in ``near_holders`` documents or more could disclose an entity in ``of_entity`` of ``total``."""
    return F.log(total / F.col("near_holders")) >= LEAST_DISCLOSURE * F.log(total / of_entity) - 1e-9


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, stop)``: every occurrence of words that disclose an entity.

    Words and entities are counted by the documents that hold them.  Near copies of a
    document prove nothing, so only the first of them counts towards ``LEAST_CONTEXTS``.
    Entities without that many documents cannot be disclosed and are left out early;
    filters of fixed size pick the documents and words worth counting.

    A document with many entities does not pair each with all its words: entities held by
    the same documents are counted as one, and only words about as rare as an entity are
    paired with it, as no other can disclose it.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")

    def holdings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                if spans := entities(text):
                    bands = _bands(text)
                    rows += [(doc_id, entity, bands) for entity in {text[start:end] for _, start, end in spans}]
            yield pd.DataFrame(rows, columns=["doc_id", "entity", "bands"])

    holding = texts.mapInPandas(holdings, "doc_id long, entity string, bands array<long>").groupBy("doc_id", "entity").agg(F.min("bands").alias("bands")).checkpoint()
    first = (
        holding.select("doc_id", "entity", F.posexplode("bands").alias("band", "value"))
        .groupBy("entity", "band", "value").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("entity", "doc_id").agg((F.count("*") == BANDS).cast("int").alias("context"))
    )
    held = holding.select("doc_id", "entity").join(first, ["entity", "doc_id"], "left").fillna(0, ["context"])
    holder_set = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "doc_id", "context")).alias(f"part_{seed}") for seed in (1, 2)))
    of_entity = held.groupBy("entity").agg(
        F.count("*").alias("of_entity"), F.sum("context").alias("contexts"), holder_set.alias("holder_set")
    ).where(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts")
    held = held.join(of_entity, "entity").groupBy("holder_set", "of_entity", "doc_id").agg(F.max("context").alias("context")).checkpoint()
    holders = MembershipFilter(held, "doc_id")

    def shared_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[holders.may_hold(frame["doc_id"].to_numpy(np.int64))]
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                yield pd.DataFrame({"doc_id": doc_id, "term": _terms(text)})

    total = F.lit(float(docs.count()))
    words = written(texts.mapInPandas(shared_words, "doc_id long, term long").distinct(), "shared-words")
    # A word occurs at least as often as in these documents, and never beside an entity more often than the entity.
    near_holders = words.groupBy("term").agg(F.count("*").alias("near_holders")).where(F.col("near_holders") >= LEAST_CONTEXTS)
    most = held.agg(F.max("of_entity").alias("of_entity")).scalar()
    pairs = (
        words.join(near_holders.where(_rare_enough(total, most)), "term")
        .join(held, "doc_id").where(_rare_enough(total, F.col("of_entity")))
        .groupBy("holder_set", "of_entity", "term").agg(F.count("*").alias("both"), F.sum("context").alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS).checkpoint()
    )
    worth_counting = MembershipFilter(pairs, "term")

    def occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        screen = _Screen(worth_counting)
        for frame in frames if worth_counting.bits.any() else ():
            n = Counter()
            for text in frame["text"]:
                n.update(set(screen(_blanked(text)).values()))
            yield pd.DataFrame({"term": list(n), "n": list(n.values())})

    counted = texts.mapInPandas(occurrences, "term long, n long").groupBy("term").agg(F.sum("n").alias("of_term"))
    information = F.log(total / F.col("of_entity"))
    shared = F.log(F.col("both") * total / (F.col("of_term") * F.col("of_entity")))
    telling = pairs.join(counted, "term").where((information > 0) & (shared >= LEAST_DISCLOSURE * information)).select("term").distinct().checkpoint()
    worth_marking = MembershipFilter(telling, "term")

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        screen = _Screen(worth_marking)
        for frame in frames if worth_marking.bits.any() else ():
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                blanked = _blanked(text)
                if marked := screen(blanked):
                    rows += [(doc_id, *m.span(), marked[m[0]]) for m in _WORD.finditer(blanked) if m[0] in marked]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "stop", "term"])

    return texts.mapInPandas(places, "doc_id long, start int, stop int, term long").join(telling, "term").select("doc_id", "start", "stop").distinct()


def terms_by_document(docs: DataFrame) -> DataFrame:
    """``(term_doc_id, term_spans)``: the disclosing words of each document as sorted ``(start, stop)``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
    return disclosing_terms(docs).groupBy(F.col("doc_id").alias("term_doc_id")).agg(spans.alias("term_spans"))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for every row of ``docs``.

    ``spans`` lists ``kind:start:end`` by kind, then place, disclosing terms last;
    ``base_sha256`` is the digest of the list without terms.  Null text is empty.  Rows
    that repeat a ``doc_id`` are one document; rows without one get no terms.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = entities(text.as_py() or "")
                kinds = [s[0] for s in spans]
                listed = _listed(spans)
                rows.append((*map(kinds.count, ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest(), listed))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    base = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )
    terms = F.transform("term_spans", lambda s: F.concat(F.lit("term:"), s["start"].cast("string"), F.lit(":"), s["stop"].cast("string")))
    own = F.when(F.col("spans") != "", F.col("spans"))
    joined = base.join(terms_by_document(docs), F.col("doc_id") == F.col("term_doc_id"), "left")
    return joined.withColumn("spans", F.concat_ws(",", own, terms)).drop("term_doc_id", "term_spans")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the name of its kind."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], KINDS[kind]]
        done = max(done, end)
    return "".join(parts) + text[done:]


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in ``text``; other columns and null texts stay."""

    spans = "spans_of_" + "_".join(docs.columns)  # longer than any column, so it clashes with none

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, terms = batch.schema.get_field_index("text"), batch.columns[-1]
            texts = [
                text and redact(text, entities(text) + [("term", s["start"], s["stop"]) for s in near or []])
                for text, near in ((t.as_py(), n.as_py()) for t, n in zip(batch.column(at), terms))
            ]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(spans)

    terms = terms_by_document(docs.select("doc_id", "text")).withColumnsRenamed({"term_spans": spans, "term_doc_id": f"id_{spans}"})
    joined = docs.join(terms, docs["doc_id"] == F.col(f"id_{spans}"), "left").drop(f"id_{spans}")
    return joined.mapInArrow(clean, docs.schema)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
