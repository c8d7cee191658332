"""Quality scores learned from preference pairs.

A Bradley-Terry model: every document has a strength, linear in its features, and
a labelled good document is preferred to a bad one with the logistic of the
difference of their strengths. Learning from pairs needs no balance between the
labels. All labelled documents are learned from: blocks of them are fitted in parallel,
and the model is the mean of their fits. The cut-off is the quantile of all their
strengths that leaves as large a share below it as there are bad documents among them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.session import stored

THRESHOLD = 0.3
BLOCK = 4000
PAIRS_PER_STEP = 2048
STEPS = 250
LEARNING_RATE = 0.05
PENALTY = 1e-4
SEED = 7

# Byte classes. UTF-8 writes Latin capitals with accents as C3 80-9E and small letters as C3 A0-BF.
CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r\x0b\x0c",
    b".",
    b",;:",
    b"!",
    b"?",
    b"|<>{}[]\\/_=",
    b"#$%&*+@^~",
    b"'\"()-`",
    bytes(range(0x80, 0xA0)),
    bytes(range(0xA0, 0xC0)),
    bytes(range(0xC0, 0x100)),
]
N_CLASSES = len(CLASSES) + 1
CLASS_OF = np.full(256, len(CLASSES), dtype=np.int16)
for _i, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _i
EXTRA_FEATURES = 5
N_FEATURES = N_CLASSES * N_CLASSES + EXTRA_FEATURES


def features(text: str | None) -> np.ndarray:
    """Shares of neighbouring byte classes, and how long and how repetitive the text is."""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not text:
        return out
    classes = CLASS_OF[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    pairs = np.bincount(classes[:-1] * N_CLASSES + classes[1:], minlength=N_CLASSES * N_CLASSES)
    out[: N_CLASSES * N_CLASSES] = np.sqrt(pairs / max(1, len(classes) - 1))
    words, lines = text.split(), text.split("\n")
    out[-5:] = (
        np.log1p(len(words)) / 10,
        1 - len(set(words)) / max(1, len(words)),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(text) / max(1, len(words)) / 20),
        np.log1p(len(text) / len(lines)) / 10,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the strength at the cut-off, and the score given to that strength."""

    mean: np.ndarray
    weights: np.ndarray
    cut: float
    threshold: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        """How far each row lies above the cut-off."""
        return (rows - self.mean) @ self.weights - self.cut

    def scores(self, rows: np.ndarray) -> np.ndarray:
        strength = self.strengths(rows)
        odds = np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(strength + odds, -500, 500)))


def in_turn(count: int, rng: np.random.Generator) -> np.ndarray:
    """Row numbers for every step, in random order, each again only after all others."""
    rounds = -(-STEPS * PAIRS_PER_STEP // count)
    return rng.permuted(np.tile(np.arange(count), (rounds, 1)), axis=1).ravel()[: STEPS * PAIRS_PER_STEP].reshape(STEPS, -1)


def fit_pairs(good: np.ndarray, bad: np.ndarray, bad_share: float, threshold: float = THRESHOLD) -> QualityModel:
    """Fit strengths to pairs from ``good`` x ``bad`` by gradient steps (Adam).

    The pairs go through all documents of both kinds again and again.
    ``bad_share`` is the share of bad documents among all labelled ones. Without a
    document of either kind there is no pair: all strengths are then equal, and all
    scores on the side of the kind that exists.
    """
    rng = np.random.default_rng(SEED)
    width = N_FEATURES
    if not len(good) or not len(bad):
        zero = np.zeros(width)
        return QualityModel(zero, zero, 1.0 if len(bad) else -1.0, threshold)
    everyone = np.concatenate([good, bad])
    mean, spread = everyone.mean(0), everyone.std(0)
    scale = 1 / (spread + 0.01)
    good, bad = (good - mean) * scale, (bad - mean) * scale
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step, (better, worse) in enumerate(zip(in_turn(len(good), rng), in_turn(len(bad), rng), strict=True), 1):
        gap = good[better] - bad[worse]
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -50, 50)))
        slope = -(lost @ gap) / PAIRS_PER_STEP + PENALTY * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    strengths = np.concatenate([good @ weights, bad @ weights])
    mass = np.concatenate([np.full(len(good), (1 - bad_share) / len(good)), np.full(len(bad), bad_share / len(bad))])
    order = np.argsort(strengths, kind="stable")
    at = min(int(np.searchsorted(np.cumsum(mass[order]), bad_share)), len(order) - 2)
    cut = float(strengths[order[at : at + 2]].mean())
    return QualityModel(mean, weights * scale, cut, threshold)


def unpacked(rows: pd.Series) -> np.ndarray:
    return np.array([np.frombuffer(x, dtype=np.float32) for x in rows]).reshape(-1, N_FEATURES)


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``quality``, ``features`` and a pseudo-random ``place`` of every labelled document.

    Texts are measured where they are read. Only their features, which are much smaller,
    are shuffled to the labels, which are too many to broadcast for a large corpus.
    """
    measured = F.pandas_udf(lambda texts: pd.Series([features(t).tobytes() for t in texts], dtype=object), "binary")
    rows = documents.where("doc_id IS NOT NULL").select("doc_id", measured("text").alias("features"))
    return rows.join(labels.hint("merge"), "doc_id").select("quality", F.xxhash64("doc_id").alias("place"), "features")


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    block: int = BLOCK,
    threshold: float = THRESHOLD,
) -> QualityModel:
    """Learn from all documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    ``learn_from`` says, from ``doc_id``, which labels may be used. The documents of each
    label are dealt into blocks of about ``block``, and each fit pairs a block of good ones
    with one of bad ones; the blocks of the rarer label take part in several fits. Null
    labels and ids are left out; of an id labelled twice, the lower label holds.
    """
    usable = (
        labels.where(learn_from)
        .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    bad_share = counts.get(0, 0) / max(1, sum(counts.values()))
    bad_blocks, good_blocks = (max(1, -(-counts.get(label, 0) // block)) for label in (0, 1))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (unpacked(sorted(rows["features"][rows["quality"] == label])) for label in (1, 0))
        if not len(good) or not len(bad):
            return pd.DataFrame({"feature": [], "mean": [], "weight": []})
        model = fit_pairs(good, bad, bad_share, threshold)
        return pd.DataFrame({"feature": range(N_FEATURES), "mean": model.mean, "weight": model.weights})

    found = stored(labelled_features(documents.where(learn_from), usable), "labelled")
    blocks = F.when(F.col("quality") == 1, good_blocks).otherwise(bad_blocks).cast("long")
    fits = F.sequence(F.pmod("place", blocks), F.lit(max(good_blocks, bad_blocks) - 1).cast("long"), blocks)
    means = (
        found.select("quality", "features", F.explode(fits).alias("fit"))
        .groupBy("fit")
        .applyInPandas(fitted, "feature int, mean double, weight double")
        .groupBy("feature")
        .agg(F.avg("mean").alias("mean"), F.avg("weight").alias("weight"))
        .orderBy("feature")
        .toPandas()
    )
    if means.empty:
        some = {label: np.zeros((found.where(F.col("quality") == label).limit(1).count(), N_FEATURES)) for label in (1, 0)}
        return fit_pairs(some[1], some[0], bad_share, threshold)
    model = QualityModel(means["mean"].to_numpy(), means["weight"].to_numpy(), 0.0, threshold)
    strength = F.pandas_udf(lambda rows: pd.Series(model.strengths(unpacked(rows))), "double")
    strengths = stored(found.select(strength("features").alias("strength")), "strengths")
    below = strengths.select(F.percentile_approx("strength", bad_share, 100_000)).first()[0]
    above = strengths.where(F.col("strength") > below).select(F.min("strength")).first()[0]
    return replace(model, cut=below if above is None else (below + above) / 2)


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; good ones lie at ``model.threshold`` or above.

    Only the text is read. Null and empty texts get the score of a text without
    features. A column that bears the name of ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def judged(texts: pd.Series) -> pd.Series:
        rows = np.zeros((len(texts), N_FEATURES), dtype=np.float32)
        for i, t in enumerate(texts):
            rows[i] = features(t)
        return pd.Series(model.scores(rows))

    return documents.withColumn(score, judged(F.col(text)))
