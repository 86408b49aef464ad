"""Corpus operators against plain Python versions on small, made-up texts."""

import itertools
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salesgeo.llm import decontamination, language, licences, packing, personal_data, quality, simhash, substrings, tokens

WORDS = [a + b + c for a in ("ba", "ko", "li", "tu", "re") for b in ("n", "s", "m", "rt") for c in ("a", "e", "io", "u", "ock")]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def make(*texts, first_id=0):
        rows = [(first_id + i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows, and columns named like internal ones."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
    rows = [
        (1, None, None, None), (2, "", "en", "web"), (3, long, "en", "web"), (4, long, None, "web"), (None, "no id here at all", "en", None),
        (5, " \n\t ", "fr", "web"), (6, "é ß 中文 \x00 \U0001f600", "fr", "web"), (7, "same row twice " * 12, "en", "web"), (7, "same row twice " * 12, "en", "web"),
        (-8, "a" * 50_000, "en", "web"),
    ]
    names = "node component kind distance start stop hits words first fingerprint component_id runs term_spans count".split()
    return spark.createDataFrame(
        [(*r, None, *["clash"] * len(names)) for r in rows], SCHEMA + "".join(f", {n} string" for n in names)
    )


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_link_near_copies(documents):
    text = prose(1, 900)
    near = text.replace(" ", "  ", 3).upper()
    found = by_id(simhash.near_duplicates(documents(prose(2, 300), text, near, text + " banock", None, "")))
    assert [found[i]["component_id"] for i in range(6)] == [0, 1, 1, 1, 4, 4]
    assert found[4]["fingerprint"] == "0" * 16 and found[1]["fingerprint"] == found[2]["fingerprint"]


def test_vantage_tree_finds_every_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 400, np.uint64)
    flips = np.array([0, 1, 3, 1 << 40, (1 << 63) + 16, 7], np.uint64)
    values = np.unique((centres[:, None] ^ flips).ravel())
    i, j = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    want = set(zip(i.tolist(), j.tolist()))
    tree = simhash.VantageTree(values[::3], 9, 2)
    found = set()
    for _, rows in tree.shards(values):
        for a, b in simhash.close_pairs(values[rows], 2):
            found |= {tuple(sorted(p)) for p in zip(rows[a].tolist(), rows[b].tolist())}
    assert tree.leaves > 3 and found == want


def test_chains_of_links_form_one_component(spark):
    from salesgeo.operators.components import connected_components

    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 103), (103, 101), (7, 7)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_languages_are_told_apart(spark, documents):
    first, second = documents(*(prose(i, 60) for i in range(40))), documents(*(prose(i, 60)[::-1] for i in range(40)), first_id=100)
    labelled = first.unionByName(second.replace("en", "xx", "lang"))
    model = language.learn_languages(labelled)
    tested = documents(prose(77, 30), prose(78, 30)[::-1], None, "12 + 7", prose(79, 3))
    assert [r["lang_pred"] for r in language.identify_languages(tested, model).orderBy("doc_id").collect()] == ["en", "xx", "und", "und", "en"]
    assert language.learn_languages(labelled.limit(0)).predict("text") == ("und", 0.0)


def removed_slowly(texts: dict[int, str]) -> dict[int, tuple[int, bytes]]:
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, mask = text.encode(), np.zeros(len(text.encode()), bool)
        for at in range(len(data) - substrings.LENGTH + 1):
            string = data[at : at + substrings.LENGTH]
            mask[at : at + substrings.LENGTH] |= string in seen
            seen.add(string)
        out[doc_id] = int(mask.sum()), np.frombuffer(data, np.uint8)[~mask].tobytes()
    return out


def test_repeated_passages_go_to_the_byte(documents):
    shared, other = prose(5, 60), prose(6, 40)
    texts = [prose(1, 50) + shared, other, shared[7:180] + prose(2, 9) + shared[40:141], shared[:99], "é" * 140, prose(1, 50) + shared, "ab" * 300, shared[3:102] + "!" + other[1:]]
    found = substrings.remove_repeats(documents(*texts)).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == removed_slowly(dict(enumerate(texts)))


def test_long_documents_are_cut_alike_in_chunks(documents, monkeypatch):
    text = prose(9, 400)
    monkeypatch.setattr(substrings, "CHUNK", 300)
    whole = substrings.runs(np.frombuffer(text.encode(), np.uint8))
    assert (whole[3] + 1).sum() == len(text) - substrings.LENGTH + 1 and (np.diff(whole[2]) == whole[3][:-1] + 1).all()


def test_personal_data_by_plain_patterns():
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and personal_data.passes_luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    parts = ["a", "@", ".", "1", "22", "255", "+", " ", "-", "(", "4111111111111111", "_", "é", "1.2.3.4"]  # made-up numbers
    rng = random.Random(4)
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]
        assert personal_data.entities(text) == want, text


def test_words_that_disclose_an_entity_are_removed(documents):
    # The address and the nickname are made up.
    told = [f"{prose(i, 9)} write to zorblax at zed@example.org {prose(i + 50, 9)}" for i in range(5)]
    others = [f"{prose(i, 30)} write to them at once" for i in range(100, 140)]
    docs = documents(*told, *others, None)
    texts = [r["text"] for r in personal_data.remove_personal_data(docs).orderBy("doc_id").collect()]
    assert all("zorblax" not in t and "<EMAIL>" in t and "write to <TERM> at" in t for t in texts[:5])
    assert texts[5:] == [*others, None]
    assert by_id(personal_data.find_personal_data(docs))[0]["spans"].count("term:") == 1


def test_disclosing_words_are_removed_wherever_they_occur(documents):
    # The address and the nickname are made up.
    letters = [f"Zorblax {prose(i, 60)} zed@example.org {prose(i + 50, 60)} zorblax" for i in range(8)]
    alone, others = f"{prose(99, 20)} zorblax {prose(98, 20)}", [prose(i, 60) for i in range(100, 160)]
    copied = [f"{prose(200, 300)} quibnix joe@example.org {prose(201, 300)} {i}" for i in range(6)]
    docs = documents(*letters, alone, *others, *copied)
    texts = [r["text"] for r in personal_data.remove_personal_data(docs).orderBy("doc_id").collect()]
    assert [t.count("<TERM>") for t in texts[:9]] == [2] * 8 + [1] and not any("zorblax" in t.lower() for t in texts)
    assert texts[9:69] == others and all("quibnix <EMAIL>" in t for t in texts[69:])


def test_disclosing_words_agree_with_counting_every_pair(documents):
    # All addresses are made up. Directories list many of them, and each also stands in letters of its own.
    rng = random.Random(8)
    addresses = [f"p{i}@example.org" for i in range(40)]
    texts = [f"{prose(i, 70)} nick{i % 40} {'Aide' if i % 3 else ''}{i % 20} {addresses[i % 40]} {prose(i + 500, 70)}" for i in range(200)]
    texts += [f"{prose(900 + i, 80)} staff{i % 2} {' '.join(rng.sample(addresses, 30 + i))} {prose(950 + i, 80)}" for i in range(8)]
    texts += [f"{prose(i, 100)} nick{i % 7} aide3" for i in range(1000, 1100)]

    words = [set(re.findall(r"\w+", re.sub(r"\S+@\S+", " ", t).lower())) for t in texts]
    of_term = Counter(w for found in words for w in found)
    telling = set()
    for address in addresses:
        holders = [i for i, t in enumerate(texts) if address in t.split()]
        information = math.log(len(texts) / len(holders))
        for word, both in Counter(w for i in holders for w in words[i]).items():
            shared = math.log(both * len(texts) / (of_term[word] * len(holders)))
            if both >= personal_data.LEAST_CONTEXTS and shared >= personal_data.LEAST_DISCLOSURE * information:
                telling.add(word)
    found = personal_data.disclosing_terms(documents(*texts)).collect()
    assert {texts[r["doc_id"]][r["start"] : r["stop"]].lower() for r in found} == telling and 10 < len(telling) < 60


def test_token_files_and_packing_hold_every_id(spark, documents, tmp_path):
    path = tokens.default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = [prose(1, 5000), None, "", " a  b\n\nc. d,\n e", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", *(prose(i, 40 * i) for i in range(9))]
    want = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    tokens.write_token_files(documents(*texts), str(tmp_path / "t"), path)
    read = tokens.read_token_files(spark, str(tmp_path / "t"))
    assert [r["tokens"] for r in read.orderBy("start").collect()] == [w.tolist() for w in want]
    assert [r["ids_crc32"] for r in tokens.token_digests(read).orderBy("doc_id").collect()] == [zlib.crc32(w.tobytes()) for w in want]

    pieces = packing.pack_documents(documents(*texts), path, end_id=2).toPandas()
    assert pieces["length"].sum() == sum(map(len, want))
    for p in pieces.itertuples():
        assert p.ids_crc32 == zlib.crc32(want[p.doc_id][p.start : p.start + p.length].tobytes())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own["length"].sum()
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and size & (size - 1) == 0 and size == own["context"].iloc[0]


def test_quality_counts_and_outliers(documents):
    texts = [prose(i, 40 + i) for i in range(80)] + ["### " + "$$$ ".join(WORDS), "a b\na b\nc d e f g h\n \n", prose(1, 12) + " " + prose(1, 12), None]
    found = by_id(quality.judge_quality(documents(*texts)))
    for i, text in enumerate(texts):
        words = (text or "").split()
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        got = found[i]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert got["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert sorted(i for i in found if not found[i]["kept"]) == [80, 81, 82, 83]


def test_the_smallest_determinant_is_found(spark):
    """Two thirds of a kind lie close together; no subset of that size found at random is more concentrated."""
    rng = np.random.default_rng(3)
    names = list(quality.FEATURES)
    values = np.concatenate([rng.normal(0, 0.3, (160, 4)) @ np.triu(np.ones((4, 4))), rng.normal(4, 0.1, (40, 4))])
    rows = spark.createDataFrame([("k", *map(float, v)) for v in values] + [("one", 1.0, 1.0, 1.0, 1.0)], ["kind", *names])
    fits = {r["kind"]: r for r in quality.smallest_determinants(rows).collect()}

    def covariance(core):
        return np.cov(core.T, bias=True) + np.diag([least**2 for least in quality.FEATURES.values()])

    found, size, lowest = fits["k"], int(200 * quality.CORE_SHARE), np.inf
    for _ in range(200):
        core = values[rng.choice(200, 5, replace=False)]
        for _ in range(20):
            off = values - core.mean(0)
            core = values[np.argsort(np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance(core)), off))[:size]]
        lowest = min(lowest, np.linalg.slogdet(covariance(core))[1])
    assert found["determinant"] <= lowest + 0.05
    assert all(abs(found[f"m_{f}"]) < 0.5 for f in names)
    assert fits["one"]["m_f_length"] == 1.0


def test_steps_hold_the_same_number_of_tokens(documents):
    docs = documents(*(prose(i, 5 + 37 * i % 900) for i in range(400))).repartition(7)
    packed = packing.pack_documents(docs, tokens.default_tokenizer(), step_tokens=8192).toPandas()
    for _, tier in packed.groupby("context"):
        filled = tier.groupby("step_id")["length"].sum().sort_index()
        assert filled.index.tolist() == list(range(len(filled))) and (filled[:-1] == 8192).all() and filled.iloc[-1] <= 8192


def test_every_allowed_replacement_is_found():
    for size in range(decontamination.LEAST_REPLACEABLE, decontamination.WINDOW + 1):
        item = np.arange(size, dtype=np.uint32)
        known = {(at, seed) for ats, seeds in decontamination.seeds(item) for at, seed in zip(ats.tolist(), seeds.tolist())}
        replaced = next(n for n in range(size, 0, -1) if (size - n) / size >= decontamination.SIMILARITY)
        for places in itertools.combinations(range(size), replaced):
            changed = item.copy()
            changed[list(places)] += 1000
            assert any((at, seed) in known for ats, seeds in decontamination.seeds(changed) for at, seed in zip(ats.tolist(), seeds.tolist())), places


def test_leaks_agree_with_comparing_every_place(spark, documents):
    rng = random.Random(5)
    items = [prose(900 + i, n).split() for i, n in enumerate((5, 6, 7, 8, 10, 13, 16, 25, 40))]
    texts = []
    for i in range(120):
        passage = list(rng.choice(items))
        for at in rng.sample(range(len(passage)), rng.randrange(1 + len(passage) // 4)):
            passage[at] = "other"
        texts.append(f"{prose(i, rng.randrange(30))} {' '.join(passage[rng.randrange(3) :])} {prose(-1 - i, rng.randrange(30))}")
    want = set()
    for i, text in enumerate(texts):
        words = text.split()
        for k, item in enumerate(items):
            size = min(16, len(item))
            least = 0.8 * size if size >= 8 else size
            windows = [item[a : a + size] for a in range(len(item) - size + 1)]
            if size >= 6 and any(sum(map(str.__eq__, w, words[b : b + size])) >= least for w in windows for b in range(len(words) - size + 1)):
                want.add((i, k))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = decontamination.contaminated(documents(*texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(want) > 50


def test_licence_notices(documents):
    texts = ["All Rights Reserved. cc-by cc by", "Licensed under the Apache License, Version 2.0", "an apache license joke", None, "under the GNU General Public License, version 3."]
    found = by_id(licences.find_licences(documents(*texts, *(prose(i, 20) for i in range(20)))))
    assert [found[i]["labels"] for i in range(5)] == ["cc-by,reserved", "apache-2.0", "", "", "gpl,gpl-3.0"]
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["n_words"]) == (3, 0, 5, 7)
    assert found[3]["n_words"] == 0 and found[3]["first_word"] is None


def test_licence_phrases_agree_with_looking_at_every_place(documents):
    rng = random.Random(3)
    parts = ["cc", "by", "CC-BY", "general", "Public", "license", "General Public License", "all", "rights", "reserved", "é", "by\u212a", "x1", "中文", ""]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", "_", ". "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    found = by_id(licences.find_licences(documents(*texts)))
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in licences.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want, text


def test_licence_versions(documents):
    header = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = ["licensed under the GNU General Public License, version 2", header.format(3), header.format(2), "Licensed under the Apache License, Version 1.1"]
    found = by_id(licences.find_licences(documents(*texts, *(prose(i, 20) for i in range(20)))))
    assert [found[i]["labels"] for i in range(4)] == ["gpl,gpl-2.0", "gpl,gpl-3.0", "gpl,gpl-2.0", ""]


def test_benchmark_passages_with_replaced_words(spark, documents):
    item = prose(500, 30).split()
    changed = [w if i % 6 != 3 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "too short"), (None, "no id")], "item_id long, text string")
    docs = documents(prose(1, 50), prose(2, 40) + " " + " ".join(changed).upper() + " " + prose(3, 40), " ".join(item[:9]) + " " + prose(4, 40), None)
    found = decontamination.contaminated(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 0)] and found[0]["similarity"] >= 0.8
    assert [r["doc_id"] for r in decontamination.without_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [0, 2, 3]


def test_names_of_special_tokens_can_stay_plain(documents):
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    plain.encode_special_tokens = True
    want = plain.encode("a <|endoftext|>", add_special_tokens=False).ids
    assert np.frombuffer(tokens.PieceEncoder(tokens.default_tokenizer(), special=False).encode("a <|endoftext|>"), "<u4").tolist() == want


def test_token_files_of_odd_rows(spark, odd_documents, tmp_path):
    path, empty = str(tmp_path / "t"), str(tmp_path / "empty")
    tokens.write_token_files(odd_documents, path, tokens.default_tokenizer())
    read = tokens.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == [None, -8, 1, 2, 3, 4, 5, 6, 7, 7]
    assert [r["start"] for r in read] == np.cumsum([0, *(r["n_tokens"] for r in read)])[:-1].tolist()
    tokens.write_token_files(odd_documents.limit(0), empty, tokens.default_tokenizer())
    assert tokens.read_token_files(spark, empty).isEmpty()


def test_token_files_allow_selective_reads(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "ROW_GROUP_BYTES", 4096)
    tokens.write_token_files(documents(*(prose(i, 200) for i in range(600))), str(tmp_path / "t"), tokens.default_tokenizer())
    files = [pq.ParquetFile(f) for f in tmp_path.glob("t/*.parquet")]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.metadata.num_row_groups)]
    assert len(groups) > len(files)
    at = {groups[0].column(i).path_in_schema: i for i in range(groups[0].num_columns)}
    for group in groups:
        ids, list_column = group.column(at["doc_id"]), group.column(at["tokens.list.element"])
        assert ids.has_offset_index and ids.has_column_index and any("DICTIONARY" in e for e in list_column.encodings)
        # Ids rise from group to group, so a few documents are found from the statistics alone.
        assert ids.statistics.max - ids.statistics.min == group.num_rows - 1


def test_repeated_notices_take_linear_time(documents):
    notice = "Licensed under the Apache License, Version 2.0. "
    started = time.monotonic()
    found = by_id(licences.find_licences(documents(notice * 20_000, "cc by " * 20_000, *(prose(i, 20) for i in range(20)))))
    assert found[0]["labels"] == "apache-2.0" and found[1]["n_base"] == 20_000
    assert time.monotonic() - started < 60


OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "without near duplicates": simhash.without_near_duplicates,
    "languages": lambda d: language.identify_languages(d, language.learn_languages(d)),
    "repeats": substrings.remove_repeats,
    "personal data": personal_data.find_personal_data,
    "redaction": personal_data.remove_personal_data,
    "packing": lambda d: packing.pack_documents(d, tokens.default_tokenizer()),
    "quality": quality.judge_quality,
    "sound": quality.sound_documents,
    "licences": licences.find_licences,
    "leaks": lambda d: decontamination.without_contaminated(d, d.selectExpr("doc_id as item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_documents, name):
    rows = OPERATORS[name](odd_documents).collect()
    ids = {r["doc_id"] for r in rows}
    if name not in ("leaks", "sound", "without near duplicates"):
        assert ids == {None, 1, 2, 3, 4, 5, 6, 7, -8}
        assert name == "packing" or len(rows) == 10
    assert OPERATORS[name](odd_documents.limit(0)).collect() == []
