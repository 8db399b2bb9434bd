"""Text quality by nearest labelled neighbours in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import keep_batches_short

FEATURES = 4096      #: hashed trigram counts of one text
TOPICS = 64          #: dimensions of the latent space
SAMPLE = 4000        #: labelled texts that are kept as neighbours, at most
NEIGHBOURS = 7       #: neighbours that vote
PRIOR_VOTES = 0.5    #: weight of the share of label 1 among all neighbours; it decides where no neighbour is similar
BLOCK = 256          #: texts that are compared with all neighbours at once

#: Bytes by shape: letters by case, digits alike, punctuation as it is.
SHAPE = np.array([97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c
                  for c in range(256)], np.uint32)
LOWER = np.array([c | 32 if 65 <= c <= 90 else c for c in range(256)], np.uint32)


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, of letters and of shapes, and of words repeated at once."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(FEATURES, np.float32)
    for half, kind in enumerate((LOWER, SHAPE)):
        c = kind[data]
        codes = (c[:-2] * 65_599 + c[1:-1]) * 65_599 + c[2:] if len(c) > 2 else c
        counts += np.bincount((codes * np.uint32(2_654_435_761) >> np.uint32(21)) + half * FEATURES // 2, minlength=FEATURES)
    words = (text or "").split()
    counts[0] += 4 * sum(a == b for a, b in zip(words, words[1:]))
    return np.sqrt(counts / max(1.0, counts.sum()))


@dataclass
class Neighbours:
    """Labelled texts in the latent space: what every task needs to judge a text."""
    mean: np.ndarray
    axes: np.ndarray
    points: np.ndarray
    labels: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space; a text without content is at the origin."""
        points = rows @ self.axes - self.mean @ self.axes
        points *= rows.any(axis=1, keepdims=True)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by cosine similarity; one half if there are none."""
        if not len(self.points):
            return np.full(len(rows), 0.5)
        near = self.place(rows) @ self.points.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
        votes = (weights * self.labels[best]).sum(axis=1) + PRIOR_VOTES * self.labels.mean()
        return np.round(votes / (weights.sum(axis=1) + PRIOR_VOTES), 6) * rows.any(axis=1)


def latent_space(rows: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Latent semantic axes by truncated singular value decomposition with a fixed random start.

    The rows take most of the memory, so their mean is taken off the products rather than off a copy of them.
    """
    mean = rows.mean(axis=0)
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], min(TOPICS, *rows.shape)), np.float32)
    for _ in range(4):
        seen = rows @ axes - mean @ axes
        axes, _ = np.linalg.qr(rows.T @ seen - np.outer(mean, seen.sum(axis=0)))
    model = Neighbours(mean, axes.astype(np.float32), np.empty(0), labels.astype(np.float32))
    model.points = model.place(rows)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> Neighbours:
    """Learn from at most ``sample`` labelled rows, drawn by a hash of their key.

    ``labels`` holds (key, label 0 or 1); rows without a label are passed over. The texts become fixed-size counts in the
    tasks, so the driver receives ``sample`` short vectors whatever the corpus holds. Without any label every text scores 0.5.
    """
    keep_batches_short(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(sample))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float16).tobytes() for t in texts], dtype=object)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(key, "_label", counted(text).alias("counts")).toArrow()
    if not len(rows):
        return Neighbours(np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32), np.empty((0, 0)), np.empty(0))
    labels, counts = rows["_label"].to_numpy(), np.empty((len(rows), FEATURES), np.float32)
    order = np.argsort(rows[key].to_numpy(), kind="stable")
    for place, row in enumerate(order.tolist()):
        counts[place] = np.frombuffer(rows["counts"][row].as_buffer(), np.float16)
    del rows
    return latent_space(counts, labels[order])


def quality(docs: DataFrame, model: Neighbours, text: str = "text") -> Column:
    """Score from 0 to 1 of every text: the higher, the likelier label 1. Null and empty texts score 0."""
    keep_batches_short(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        known = Neighbours(**shared.value)
        blocks = [known.score(np.stack([features(t) for t in texts[at:at + BLOCK]])) for at in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")
    return scored(F.col(text))
