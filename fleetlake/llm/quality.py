"""Quality classifier learnt from trusted positives and unlabelled text.

Only good documents are trusted as examples; web text at large is a mixture of
good and bad. The share of good documents in it (the class prior) is estimated
from the same two samples. With it, the risk of calling bad text good can be written without any negative example:
``R = prior * R_pos(+) + max(0, R_unl(-) - prior * R_pos(-))``. The second term
is kept from going below zero, as a flexible model would otherwise overfit it.

The model is a small network over counts taken from the whole text. It is
fitted on a bounded sample (``SAMPLE_ROWS`` of each kind, chosen by a hash of
the key) and applied to every document inside the scan's own tasks.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 15_000
_HIDDEN = 16
_STEPS = 500

# Byte classes whose shares describe a text.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"|",
            b"#$%&*+/<=>@\\^_~{}[]", b"\"'()-`", b"\n", b" \t\r", bytes(range(128, 256)))
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _i] = 1.0
N_FEATURES = len(_CLASSES) + 5


def text_features(text: str | None) -> np.ndarray:
    """Shares of character classes, word repetition, word length and text length."""
    raw = (text or "").encode("utf-8", "replace")
    words = (text or "").split()
    n, size = max(len(words), 1), max(len(raw), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF
    letters = max(counts[0] + counts[1] + counts[10], 1.0)
    return np.concatenate([counts / size, [
        counts[0] / letters,
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        size / n / 10.0,
        np.log1p(len(words)) / 10.0,
    ]])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the fitted network; ``prior`` is the share of good documents."""

    prior: float
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float

    def score(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh((features - self.mean) / self.scale @ self.w1 + self.b1)
        return _sigmoid(hidden @ self.w2 + self.b2)


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss and Adam.

    Without positives or unlabelled rows the model scores every text 0.5.
    """
    if not len(positive) or not len(unlabelled):
        zero = np.zeros(N_FEATURES)
        return QualityModel(prior, zero, zero + 1, np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), 0.0)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    x = (np.vstack([positive, unlabelled]) - mean) / scale
    n_pos = len(positive)
    rng = np.random.default_rng(seed)
    p = [rng.normal(0, N_FEATURES ** -0.5, (N_FEATURES, _HIDDEN)), np.zeros(_HIDDEN),
         rng.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(1)]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, _STEPS + 1):
        hidden = np.tanh(x @ p[0] + p[1])
        good = _sigmoid(hidden @ p[2] + p[3][0])
        slope = good * (1 - good)
        as_bad = good[n_pos:].mean() - prior * good[:n_pos].mean()
        d_bad = np.concatenate([-prior * slope[:n_pos] / n_pos, slope[n_pos:] / len(unlabelled)])
        d_good = np.concatenate([-prior * slope[:n_pos] / n_pos, np.zeros(len(unlabelled))])
        # Below zero the second term has overfitted: step back from it alone.
        dz = d_good + d_bad if as_bad >= 0 else -d_bad
        dh = np.outer(dz, p[2]) * (1 - hidden ** 2)
        grads = [x.T @ dh, dh.sum(0), hidden.T @ dz, np.array([dz.sum()])]
        for i, g in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            p[i] = p[i] - 0.02 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(prior, mean, scale, p[0], p[1], p[2], float(p[3][0]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents in unlabelled text, from the features of both samples.

    A first model is fitted to every other row and scores the rest. Of all texts
    that it scores above some limit, hardly any are bad if the limit is high; so
    the share of the unlabelled texts above it, divided by that of the positive
    ones, comes close to the prior. The limit used has the least such ratio, with
    a margin for the chance in few rows.
    """
    if len(positive) < 4 or len(unlabelled) < 4:
        return 0.5
    model = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5)
    pos, unl = np.sort(model.score(positive[1::2])), np.sort(model.score(unlabelled[1::2]))
    limits = np.unique(np.concatenate([pos, unl]))
    above_pos = 1 - np.searchsorted(pos, limits) / len(pos)
    above_unl = 1 - np.searchsorted(unl, limits) / len(unl)
    margin = np.sqrt(np.log(40) / 2 / len(pos)) + np.sqrt(np.log(40) / 2 / len(unl))
    used = above_pos > 0
    best = np.argmin((above_unl[used] + margin) / above_pos[used])
    return float(np.clip(above_unl[used][best] / above_pos[used][best], 0.01, 0.99))


def is_held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on documents labelled good and on unlabelled text.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). Held-out rows
    are used neither as examples nor as unlabelled text, and labels of bad
    documents not at all.
    """
    trusted = (labels.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).where("quality = 1").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).withColumn("trusted", F.lit(True)))
    share = sample_rows / max(docs.count(), 1)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = (docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id")))
              .join(F.broadcast(trusted), "doc_id", "left")  # at most sample_rows keys
              .select(F.coalesce("trusted", F.lit(False)).alias("trusted"), drawn.alias("drawn"), "text")
              .where("trusted OR drawn")
              .select("trusted", "drawn", _features_udf()("text").alias("features")).toPandas())
    features = np.array(sample["features"].tolist(), dtype=float).reshape(-1, N_FEATURES)
    positive, unlabelled = features[sample["trusted"].to_numpy(bool)], features[sample["drawn"].to_numpy(bool)]
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(positive, unlabelled))


def _features_udf():
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])
    return features


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a text from 0 to 1, higher for good ones; null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([text_features(t) for t in texts])))
    return score(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (repeated rows keep their own row)."""
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""
    return docs.where(quality_score(model, docs["text"]) >= 0.5)
