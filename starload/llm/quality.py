"""A quality classifier learned from trusted good documents and unlabelled web text.

No rejected documents are needed: the unlabelled text is a mixture, and the
share of good documents in it (the *class prior*) tells how much of its loss the
good ones explain. That share is estimated from the two samples alone. The risk of the rest can't be negative, so training stops
lowering it at zero. That keeps a flexible model from calling every document
outside the trusted set bad.

The features describe how a text is written, not what it is about: shares of
characters, repetition and word lengths. They work for any language and are
cheap enough to score every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.hashing import chunks, word_hashes

#: Largest numbers of trusted and of unlabelled documents that a model is fitted on.
SAMPLE = 8000
FEATURES = 134


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: square roots of character shares, then length, repetition and word length."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, text in enumerate(texts):
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        out[i, :128] = counts[:128]
        out[i, 128] = counts[128:].sum()
    sizes = np.maximum(1, out[:, :129].sum(axis=1, keepdims=True))
    out[:, :129] = np.sqrt(out[:, :129] / sizes)
    out[:, 129] = np.log1p(sizes[:, 0]) / 10
    for lo, hi in chunks(texts):
        words, bounds = word_hashes(texts[lo:hi])
        again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), lo):
            if b > a:
                different = len(np.unique(words[a:b]))
                out[i, 130:] = different / (b - a), (again[b - 1] - again[a]) / (b - a), len(texts[i]) / (b - a) / 20, 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality per row of features."""
        return 1 / (1 + np.exp(-np.clip((rows - self.centre) / self.spread @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model with the Adam method.

    ``good`` and ``mixed`` are features of trusted and of unlabelled texts,
    ``prior`` the share of good ones among the unlabelled.
    """
    centre, spread = mixed.mean(axis=0), mixed.std(axis=0) + 1e-2
    rows = np.hstack([(np.vstack([good, mixed]) - centre) / spread, np.ones((len(good) + len(mixed), 1))]).clip(-8, 8)
    good, mixed = rows[: len(good)], rows[len(good) :]
    weights, mean, square = np.zeros(rows.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, mixed))
        # Loss of the unlabelled as bad, less what the good ones among them contribute.
        rest = -np.log1p(-p_mixed + 1e-12).mean() + prior * np.log1p(-p_good + 1e-12).mean()
        rest_slope = mixed.T @ p_mixed / len(mixed) - prior * (good.T @ p_good) / len(good)
        slope = prior * (good.T @ (p_good - 1)) / len(good) + rest_slope if rest >= 0 else -rest_slope
        slope = slope + 1e-3 * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, spread, weights[:-1], float(weights[-1]))


def estimated_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from the features of both samples.

    Any score above which good texts lie also has their part of the unlabelled above
    it, and some bad ones more. So the share of unlabelled texts above a score,
    divided by that of trusted ones, is never less than the prior, and comes close
    where the bad ones stay below. Scores are learned on one half of the texts and the
    shares are taken on the other.
    """
    if min(len(good), len(mixed)) < 4:
        return 0.5
    model = fit_positive_unlabelled(good[::2], mixed[::2], 0.5)
    trusted, unlabelled = np.sort(model.scores(good[1::2])), np.sort(model.scores(mixed[1::2]))
    # Above the middle of the trusted texts a share would rest on few of them, in the end on none.
    levels = trusted[: len(trusted) // 2 + 1]
    above = [1 - np.searchsorted(s, levels, side="left") / len(s) for s in (trusted, unlabelled)]
    share = above[1] / above[0]
    # The smallest of many shares would mostly be an accident, so each counts with three times its standard error.
    error = np.sqrt(sum((1 - a) / (np.maximum(a, 1e-9) * len(s)) for a, s in zip(above, (trusted, unlabelled), strict=True)))
    return float(np.clip(share[(share * (1 + 3 * error)).argmin()], 0.01, 0.99))


def _sampled_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents named in ``ids``, at most ``SAMPLE`` of them."""
    chosen = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features([t or b"" for t in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["row"])

    texts = docs.join(chosen, "doc_id", "left_semi").select(F.col("text").cast("binary"))
    found = texts.mapInArrow(extract, "row binary").limit(2 * SAMPLE).toArrow().column("row").to_pylist()
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, FEATURES).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents with ``quality`` 1 in ``labels`` and on as many unlabelled ones.

    Both samples hold at most ``SAMPLE`` documents, chosen by a hash of their
    id. Other labels are not used, and needn't be given. Without a document of
    quality 1, the model scores every text 0.5.
    """
    good = _sampled_features(docs, labels.where("doc_id IS NOT NULL AND quality = 1").select("doc_id").distinct())
    mixed = _sampled_features(docs, docs.select("doc_id").where("doc_id IS NOT NULL").distinct())
    if not len(good):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    return fit_positive_unlabelled(good, mixed, estimated_prior(good, mixed))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its text is good, from 0 to 1.

    Only the text counts. A NULL text is an empty one; repeated rows are each
    scored; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(features([t or b"" for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""

    @F.pandas_udf("double")
    def score(texts):
        return pd.Series(model.scores(features([t or b"" for t in texts])))

    return docs.where(score(F.col("text").cast("binary")) >= threshold)
