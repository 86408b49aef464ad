"""Documents with known faults on their way through all stages."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from salesgeo.llm import tokens

SYLLABLES = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u", "an", "or")]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def test_each_stage_takes_out_its_own(spark, tmp_path):
    item = prose(1000, 30)
    clean = {i: " ".join(prose(i, 60 + i)) for i in range(80)}
    # The address is made up for the test.
    private = " ".join(prose(200, 50)) + " write to jo.doe@mail.example today " + " ".join(prose(201, 50))
    faulty = {
        100: "too short",
        101: "again and again the same " * 20,
        102: clean[7],
        103: " ".join(prose(300, 40) + item + prose(301, 40)),
        104: None,
    }
    texts = {**clean, **faulty, 105: private}
    pq.write_table(
        pa.table({
            "doc_id": pa.array(list(texts), pa.int64()), "text": pa.array(list(texts.values()), pa.string()),
            "lang": ["en"] * len(texts), "source": ["web"] * len(texts),
            "n_chars": pa.array([len(t or "") for t in texts.values()], pa.int64()),
        }),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table({"item_id": pa.array([1], pa.int64()), "text": [" ".join(item)]}), tmp_path / "benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    assert set(pieces["doc_id"]) == {*clean, 105}
    encode = Tokenizer.from_file(tokens.default_tokenizer()).encode
    want = {**clean, 105: private.replace("jo.doe@mail.example", "<EMAIL>")}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*encode(want[doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert own["length"].sum() == len(ids)
        assert all(p.ids_crc32 == tokens.crc32_of(ids[p.start : p.start + p.length].tobytes()) for p in own.itertuples())
