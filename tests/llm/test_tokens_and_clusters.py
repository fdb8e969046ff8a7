"""Token counts, token alignment and clusters, each compared with a plain version over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm.prefix_tokens import PrefixCounter, longest_within, prefix_token_counts, tokens_before
from starload.llm.packing import read_vocabulary
from starload.llm.queries import align_tokens, cluster_embeddings, count_tokens
from starload.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, aligned_tokens
from starload.llm.vector_clusters import clustered_vectors, unsure

#: Made-up texts that hold special strings, odd white space, rare characters and unfinished words.
ODD_TEXTS = [
    None, "", " ", "\n\n a", "the the  the", "don't we'll they're", "a<|endoftext|>b  <|endoftext|>", "<|endof", "日本 👍🏽é",
    "x" * 3000, "࢏\U00010940 1234", "▁a ▁", "</s><s> hi", "a\x00b", "=" * 200 + " " * 70 + "z", "the the  the",
]


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))


def test_every_prefix_has_its_exact_count(byte_tokenizer):
    counter, rng = PrefixCounter(read_vocabulary()), random.Random(2)
    parts = ["<|endoftext|>", "<|endof", " ", "  ", "\n", "\t", "'re", "'l", "é", "日本", "👍🏽", "the", "123", "...", "　", "࢏"]
    for text in ["".join(rng.choices(parts, k=8)) for _ in range(60)] + [t for t in ODD_TEXTS if t and len(t) < 300]:
        assert counter.counts(text).tolist() == [len(byte_tokenizer.encode(text[:i]).ids) for i in range(1, len(text) + 1)]


def test_stored_counts_answer_truncation_and_budget(spark, documents, byte_tokenizer):
    counted = prefix_token_counts(documents(list(enumerate(ODD_TEXTS)) + [(None, "no id")]))
    asked = counted.select("doc_id", "n_bytes", "n_tokens", tokens_before("counts", 5).alias("five"), longest_within("counts", 3).alias("fit"))
    rows = {r.doc_id: r for r in asked.collect()}
    assert len(rows) == len(ODD_TEXTS) + 1
    for i, text in enumerate(ODD_TEXTS):
        text = text or ""
        sizes = [len(byte_tokenizer.encode(text[:n]).ids) for n in range(min(len(text), 300) + 1)]
        assert rows[i].n_bytes == len(text.encode())
        assert rows[i].n_tokens == len(byte_tokenizer.encode(text).ids)
        assert rows[i].five == sizes[min(5, len(text))]
        assert rows[i].fit == max(n for n, size in enumerate(sizes) if size <= 3)


def _token_bytes(text: str, ours: Tokenizer, theirs) -> tuple[list, list]:
    """Tokens of both sides as ``(id, bytes)``."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    encoded = ours.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens, strict=True)]
    pieces = [(i, theirs.id_to_piece(i)) for i in theirs.encode(text)]
    return a, [(i, bytes([int(p[3:5], 16)]) if theirs.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def _aligned(text: str | None, ours: Tokenizer, theirs):
    """Numbers of tokens, groups and links of one text, found by walking along both sides."""
    a, b = _token_bytes(text, ours, theirs) if text else ([], [])
    whole = b" " + (text or "").encode()
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return 0, 0, [], []
    groups, links, i, j, a_end, b_end = [([], [])], [], 0, 0, len(a[0][1]), len(b[0][1])
    while True:
        links.append((a[i][0], b[j][0]))
        done = a_end, b_end
        if done[0] <= done[1]:
            groups[-1][0].append(str(a[i][0]))
            i += 1
            a_end += len(a[i][1]) if i < len(a) else 0
        if done[1] <= done[0]:
            groups[-1][1].append(str(b[j][0]))
            j += 1
            b_end += len(b[j][1]) if j < len(b) else 0
        if i == len(a):
            return len(a), len(b), groups, links
        if done[0] == done[1]:
            groups.append(([], []))


def test_alignment_equals_a_walk_along_both_sides(documents, byte_tokenizer):
    ours = Tokenizer.from_str(byte_tokenizer.to_str())
    ours.encode_special_tokens = True
    theirs = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    expected = [_aligned(t, ours, theirs) for t in ODD_TEXTS]
    counts = Counter(link for *_, links in expected for link in links)
    best: Counter = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = {r.doc_id: r for r in aligned_tokens(documents(list(enumerate(ODD_TEXTS)))).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert any(n_a == 0 and t for t, (n_a, *_) in zip(ODD_TEXTS, expected, strict=True))
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert r.groups == ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(5, 6))
    good = [(i, (middles[i % 5] + rng.normal(size=6) * 0.2).tolist()) for i in range(400)] + [(7, [0.5] * 6), (8, [0.5] * 6)]
    odd = [(900, None), (901, [1.0]), (902, [math.nan] * 6), (903, [None] * 6), (904, [math.inf] * 6), (905, [1e12] * 6), (906, [])]
    table = spark.createDataFrame([(*r, 1) for r in good + odd], "vec_id long, embedding array<double>, cluster int")
    points = np.floor(np.array([v for _, v in good]) * 1024).astype(np.int64)
    order = sorted(range(len(good)), key=lambda i: (hashlib.sha256(f"3:{good[i][0]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[order[:4]].copy()
    for last in [False] * 10 + [True]:
        apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for j in set(nearest.tolist()) if not last else ():
            centroids[j] = points[nearest == j].sum(axis=0) // (nearest == j).sum()
    found = clustered_vectors(table, k=4, dimensions=6).collect()
    want = Counter(
        (i, int(c), int(d[c]), int(apart.min(axis=1)[nearest == c].sum()), int(apart.min(axis=1).sum()), tuple(centroids[c].tolist()))
        for (i, _), c, d in zip(good, nearest, apart, strict=True)
    )
    assert Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found) == want
    assert clustered_vectors(table.where("vec_id = 900"), dimensions=6).collect() == []


def test_bounds_use_the_straight_way_of_a_centroid():
    # One centroid goes away and comes back: its steps add up to 20, the way is 0.
    history = np.array([[[0, 0], [30, 0]], [[10, 0], [30, 0]], [[0, 0], [30, 0]]], np.int64)
    compared, distances = np.array([0]), np.array([[12.0, 18.0]])
    assert not unsure(compared, distances, history)[0]
    assert unsure(compared, distances, history[:2])[0]


def test_registered_forms_have_their_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counted = count_tokens(spark, folder).agg(F.count("*"), F.sum((F.col("n_tokens") > 512).cast("int")), F.count_if("over_limit")).first()
    assert counted[1] == counted[2]
    for frame, column in [(align_tokens(spark, folder), "groups_sha256"), (cluster_embeddings(spark, folder), "centroid_sha256")]:
        assert {len(r[0]) for r in frame.select(column).distinct().collect()} == {64}
