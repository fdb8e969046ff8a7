"""The whole pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from starload.llm.packing import byte_encoding, read_vocabulary, token_ids
from starload.session import new_run_dir


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Good documents, junk, a copy, a benchmark passage without an id, and a made-up address."""
    rng = random.Random(12)
    good = {i: _prose(rng, 120) for i in range(80)}
    junk = {100 + i: _prose(rng, 120).upper().replace(" ", "!!! ") for i in range(80)}
    item = _prose(rng, 40)
    rows = [*good.items(), *junk.items(), (200, good[3] + " tail"), (None, good[4][:200] + item), (201, _prose(rng, 100) + " to ann@example.org now")]
    folder = new_run_dir(spark, "corpus")
    documents = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    marked = [(i, int(i < 100)) for i in [*range(60), *range(100, 160)]] + [(201, 1)]
    spark.createDataFrame(marked, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(rows)


def test_every_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in rows}
    # Near-duplicates keep one of the two, and the leaking document is the only one without an id.
    assert set(range(80)) <= found | {3} and None not in found
    assert (3 in found) != (200 in found)
    assert not found & set(range(100, 180))
    own = sorted((r for r in rows if r.doc_id == 201), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
    clean = texts[201].replace("ann@example.org", "[EMAIL]")
    assert ids == [*token_ids(byte_encoding(read_vocabulary()), clean).tolist(), 1]
