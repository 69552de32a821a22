"""A quality score from naive Bayes features and a linear support vector machine.

A text's features are indicators: its words, pairs of neighbouring word shapes,
and how large a share of the text each shape has. Each indicator is scaled by the
log ratio of its frequency in good and bad texts, and a linear model with hinge
loss is fitted by dual coordinate descent.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.piece_cache import PieceCache, slices, worker_cache
from learnlog.llm.samples import bounded_sample

BITS = 18
PIECE = 64
# Bound on the labelled texts that a model learns from.
TRAINING_TEXTS = 8_000
REPEATED = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def describe(word: str) -> bytes:
    """Hashes of a word in lower case and of its shape: letters, capitals, digits and
    signs, with runs cut to one. A text without white space is one long word: every
    PIECE characters of a word are described for themselves."""
    found = []
    for part in (word[i: i + PIECE] for i in range(0, len(word), PIECE)):
        shape = re.sub(r"(.)\1+", r"\1", "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in part))
        found += [_hash(part.lower()), _hash("shape " + shape)]
    return np.array(found, np.uint64).tobytes()


def _hash(text: str) -> int:
    data = text.encode("utf-8", "surrogatepass")
    return zlib.crc32(data) << 32 | zlib.adler32(data[::-1])


def features(words: np.ndarray) -> np.ndarray:
    """Sorted numbers of a text's indicators, from its words' hashes (words x 2)."""
    if not len(words):
        return np.zeros(1, np.int32)
    own, shape = words[:, 0], words[:, 1].copy()
    shape[1:][own[1:] == own[:-1]] = REPEATED
    kinds, counts = np.unique(shape, return_counts=True)
    share = np.ceil(-4 * np.log2(counts / len(shape))).clip(0, 40).astype(np.uint64)
    length = np.array([1_000 + int(2 * np.log2(len(shape)))], np.uint64)
    found = np.concatenate([own, shape[1:] * np.uint64(3) + shape[:-1], kinds + (share + np.uint64(1)) * REPEATED, length])
    return np.unique(((found ^ (found >> np.uint64(29))) * MIX >> np.uint64(64 - BITS)).astype(np.int32))


def text_features(batches, text: str):
    """Each slice of the batches with the features of its texts."""
    cache = worker_cache("word features", lambda: PieceCache(lambda words: map(describe, words)))
    for batch in batches:
        for part, texts in slices(batch, text):
            yield part, [features(np.frombuffer(b"".join(w), np.uint64).reshape(-1, 2)) for w in cache.encode([t.split() for t in texts])]


@dataclass
class QualityModel:
    """Weights of the indicators, and the slope and offset that turn a margin into a probability."""
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        margin = self.weights[found].sum() / np.sqrt(len(found)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", texts: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from about `texts` rows of `labels` (key, label 0 or 1) and their texts.

    Rows without a label are left out. With no text of one class the model scores
    every text as the other, or 0.5 with no text at all.
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_y")), key, texts)

    def run(batches):
        for part, found in text_features(batches, text):
            yield pa.RecordBatch.from_arrays([part.column(key).cast(pa.int64()), part.column("_y"), pa.array([f.tobytes() for f in found], pa.binary())], ["k", "y", "f"])

    # The sample's size is bounded by `texts`, so it can be sent to every task.
    rows = sorted(docs.select(key, text).join(F.broadcast(chosen), key).mapInArrow(run, "k long, y int, f binary").collect())
    y = np.array([1.0 if r.y else -1.0 for r in rows])
    x = [np.frombuffer(r.f, np.int32) for r in rows]
    if len({*y}) < 2:
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, 5.0 * float(np.sign(y.sum())))
    held = np.arange(len(y)) % 5 == 0
    weights, bias = descend([f for f, h in zip(x, held) if not h], y[~held]) if len({*y[~held]}) == 2 else descend(x, y)
    margins = np.array([weights[f].sum() / np.sqrt(len(f)) + bias for f in x])
    return QualityModel(weights, bias, *calibrate(margins[held], y[held]))


def descend(x: list[np.ndarray], y: np.ndarray, c: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Hinge-loss weights for indicators scaled by their log-count ratios. Both classes weigh the same."""
    counts = {s: np.full(1 << BITS, 1.0) for s in (1.0, -1.0)}
    for found, sign in zip(x, y):
        counts[sign][found] += 1
    ratio = np.log(counts[1.0] / ((y > 0).sum() + 2)) - np.log(counts[-1.0] / ((y < 0).sum() + 2))
    weights, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(y))
    values = [ratio[f] / np.sqrt(len(f)) for f in x]
    norms = np.array([v @ v + 1 for v in values])
    most = c * len(y) / np.where(y > 0, 2 * (y > 0).sum(), 2 * (y < 0).sum())
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            gap = 1 - y[i] * (weights[x[i]] @ values[i] + bias)
            step = np.clip(alpha[i] + gap / norms[i], 0, most[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[x[i]] += step * y[i] * values[i]
                bias += step * y[i]
    return weights * ratio, bias


def calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back margins, by Newton's method."""
    target, a, b = (y > 0) * (1 - 2 / (len(y) + 2)) + 1 / (len(y) + 2), 1.0, 0.0
    features_ = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -50, 50)))
        hessian = features_.T @ (features_ * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(hessian, features_.T @ (p - target) + 1e-3 * np.array([a - 1, b])), -2, 2)
    return max(float(a), 0.01), float(b)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """`docs` with the column quality_score (0 to 1), replacing a column of that name.

    A null text counts as an empty one, which has a score like any other text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("quality_score")

    def run(batches):
        for part, found in text_features(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([shared.value.score(f) for f in found], pa.float64())], [*part.schema.names, "quality_score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return kept.mapInArrow(run, fields + "quality_score double")
