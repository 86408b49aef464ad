"""Spelling variants, hard negatives and byte-pair encoding against plain versions on small, made-up data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesgeo.llm import bpe, negatives, spelling, tokens


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups_slowly(counts: dict[str, int]) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return out


def test_variants(spark):
    rng, counts = random.Random(1), Counter()
    for _ in range(150):
        word = "".join(rng.choices("abé", weights=(5, 3, 1), k=rng.randint(4, 9)))
        for _ in range(5):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "a", "o", "ÿ"]) + word[at + rng.randint(0, 1) :]] += rng.choice([1, 3, 7, 20, 90])
    counts |= {"aaaaaaaa": 50, "aaaaaaa": 9, "ababab": 8, "bababa": 30, "ababa": 90}
    rows = spark.createDataFrame([(w, n // 2) for w, n in counts.items()] + [(w, n - n // 2) for w, n in counts.items()] + [(None, 9)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    want = groups_slowly(counts)
    assert got == want and sum(w[1] != w[0] for w in want.values()) > 50
    assert spelling.group_variants(rows.limit(0)).isEmpty()


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ, été Été×x 3rd Şa \u212A"), (1, "It"), (None, "a A"), (2, None), (3, "")], "doc_id long, text string")
    got = Counter({(r["doc_id"], r["word"]): r["n"] for r in spelling.document_words(docs.withColumn("word", F.lit("clash"))).where("doc_id is null or word <> 'it'").collect()})
    assert got == {(1, "s"): 1, (1, "ÉtÉ"): 1, (1, "été"): 1, (1, "Été×x"): 1, (1, "rd"): 1, (1, "a"): 1, (None, "a"): 2}


def negatives_slowly(rows, anchors) -> list:
    usable = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows if label is not None and v and None not in v and np.isfinite(v).all()}
    out = []
    for a in anchors & usable.keys():
        label, vector = usable[a]
        ranked = sorted((-int(vector @ v), i, other) for i, (other, v) in usable.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out += [(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 40])
def test_hard_negatives(spark, width, monkeypatch):
    monkeypatch.setattr(negatives, "LEAST_ROWS", 100)
    monkeypatch.setattr(negatives, "FIRST_DEPTH", 4)
    rng = np.random.default_rng(width)
    # Few distinct values, so that scores tie.
    rows = [(i, int(rng.integers(3)), (rng.integers(-3, 6, width) / 8).tolist()) for i in range(700)]
    rows += [(700, None, rows[0][2]), (710, 1, None), (720, 1, [None] * width), (730, 1, [float("nan")] * width), (740, 2, [0.0] * width), (750, 1, [float("inf")] * width), (760, 9, rows[0][2])]
    vectors = spark.createDataFrame([*rows, rows[0]], "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("clash"))
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    want = negatives_slowly(rows, set(range(0, 770, 10)))
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 1000
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).isEmpty()


def test_threshold_stops_early():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (20_000, 2))
    lists, scored = negatives.SortedLists(np.arange(20_000), np.zeros(20_000, int), vectors), []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray) and key.ndim == 1:
                scored.append(len(key))
            return super().__getitem__(key)

    lists.vectors = lists.vectors.view(Watched)
    (rows, scores), = lists.search(np.array([40, -9]), np.ones(20_000, bool), [(-(2**62), 2**62)], 5)
    plain = vectors @ [40, -9]
    assert rows.tolist() == np.lexsort((np.arange(20_000), -plain))[:5].tolist() and scores.tolist() == sorted(plain.tolist())[:-6:-1]
    assert sum(scored) < 5_000


def test_encoding_equals_the_library():
    path = tokens.default_tokenizer()
    library, encoder = Tokenizer.from_file(path), bpe.BacktrackingEncoder(path)
    parts = [*" \n\tabé中1.,'!_\x00\x1c\x85 ​　́", "  ", " ", " ", "the", "ing", "'s", "'re", "22", "👍", "<|endoftext|>", "aaaa", "\r\n", "Ⅷ", " th", "ational"]
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = library.encode(text, add_special_tokens=False).ids
        got = np.frombuffer(encoder.encode(text), "<u4")
        assert got.tolist() == want, text
        assert encoder.vocabulary.decode(got).decode("utf-8", "replace") == library.decode(want, skip_special_tokens=False)
    library.encode_special_tokens = True
    assert np.frombuffer(bpe.BacktrackingEncoder(path, special=False).encode("a<|endoftext|>"), "<u4").tolist() == library.encode("a<|endoftext|>").ids


def test_round_trip_of_odd_documents(spark):
    long = "".join(random.Random(1).choices("ab", k=300_000))
    rows = [(1, "one two"), (1, "one two"), (None, "x"), (2, None), (3, ""), (4, long), (5, "\x00 \U0001f600")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, tokens string")
    encoded = bpe.encode_documents(docs, tokens.default_tokenizer())
    decoded = bpe.decode_documents(encoded, tokens.default_tokenizer()).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in decoded), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert all(len(r["tokens"]) == 0 for r in decoded if r["doc_id"] in (2, 3)) and bpe.encode_documents(docs.limit(0), tokens.default_tokenizer()).isEmpty()
