"""A quality score learnt from preferences between documents.

By the Bradley-Terry model, a good document beats a bad one with a probability
that grows with the difference of their scores.  Scores are linear in features
of a text's writing, so fitting is logistic regression on feature differences
of labelled pairs.  Documents below a quantile of the labelled scores count as
bad; the quantile is the share of bad labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.tables import free_name, read_table
from ringtrial.llm.wordhash import text_bytes, word_hashes

MAX_LABELLED = 20_000  # rows the model is fitted on; a few MB of features
PAIRS = 100_000
PASS_SCORE = 0.3
# Byte groups whose shares of a text are features.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#*$%&<>@", b".,;:", b"\n", b"\"'()[]{}=+-_/\\~^`", b" "]
_GROUP_OF = np.zeros((256, len(GROUPS) + 1))
for _i, _group in enumerate(GROUPS):
    _GROUP_OF[list(_group), _i] = 1
_GROUP_OF[128:, -1] = 1


def features(data: np.ndarray) -> np.ndarray:
    """How a text is written: shares of byte groups, word lengths, and how much repeats."""
    shares = np.sqrt(np.bincount(data, minlength=256) @ _GROUP_OF / max(len(data), 1))
    words = word_hashes(data, lower=True)
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    size = len(words)
    return np.concatenate([shares, shares**2, [
        np.log1p(size), 1 / (1 + size), len(data) / (size + 1) / 10,
        len(np.unique(words)) / max(size, 1), 1 - len(set(lines)) / max(len(lines), 1), np.log1p(size / max(len(lines), 1)),
    ]])


@dataclass(frozen=True)
class Preference:
    """A fitted model; ``score`` is PASS_SCORE exactly at the cut."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        at_cut = np.log(PASS_SCORE / (1 - PASS_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.scale * (self.raw(x) - self.cut) + at_cut, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a logistic regression without intercept, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(x: np.ndarray, good: np.ndarray) -> Preference:
    """Fit to features and labels.  With labels of one kind only, every document gets the same, passing score."""
    x = x if len(x) else np.zeros((1, len(features(np.empty(0, np.uint8)))))
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    plain = Preference(mean, spread, np.zeros(x.shape[1]), -1.0, 1.0)
    if not good.any() or good.all():
        return plain
    rng = np.random.default_rng(7)
    better, worse = rng.choice(np.flatnonzero(good), PAIRS), rng.choice(np.flatnonzero(~good), PAIRS)
    z = np.clip((x - mean) / spread, -8, 8)
    difference = z[better] - z[worse]
    weights = _logistic(difference, np.ones(PAIRS), ridge=PAIRS / 1000)
    raw = z @ weights
    cut = float(np.quantile(raw, 1 - good.mean()))
    return Preference(mean, spread, weights, cut, 1.0)


def fit_preference(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Preference:
    """Fit to at most ``max_labelled`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``quality``; rows without a label, an id or
    a document do not count.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "quality").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        "quality", _features(F.col("text")).alias("x")).toArrow()
    x = np.array(rows["x"].to_pylist(), float)
    return fit(x, np.array(rows["quality"], float) > 0.5)


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in text_bytes(texts)], pa.list_(pa.float64()))

    return extract(text)


def preference_score(model: Preference, text: Column) -> Column:
    """A text's score from 0 to 1; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([features(t) for t in text_bytes(texts)])) if len(texts) else [], pa.float64())

    return score(text)


def preferred_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the cut, with their own columns."""
    name = free_name(docs, "score")
    return docs.withColumn(name, preference_score(fit_preference(docs, labels), F.col("text"))).where(F.col(name) >= PASS_SCORE).drop(name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score, learnt from ``labels`` outside the held-out fifth of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_preference(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), preference_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
