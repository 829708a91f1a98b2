"""A quality classifier for whole texts: random-indexing word vectors and a small neural network.

Every text gives all its words the same sparse random vector; a word's vector is
the sum over all texts that hold it, so words used in the same company end up
alike.  A text is the mean of its words' vectors and a few measures of its form,
which a two-layer network turns into a probability.  A temperature fitted on
rows that the network was not trained on keeps the probabilities honest.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.text import HashedWords, rows_of

# Words share this many vectors by hash.
BUCKETS = 4096
SIZE = 32
# Places of a text's random vector that are not zero.
SPARKS = 4
HIDDEN = 24
# Labelled rows that the network is fitted on at most, those with the smallest id hashes.
FIT_ROWS = 12_000

_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")


def _buckets(text: str | None, hashed: HashedWords) -> np.ndarray:
    tokens = _TOKEN.findall(text.encode("utf-8", "surrogatepass")) if text else []
    return (hashed.of(tokens) % np.uint64(BUCKETS)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all word buckets over all texts, of length 1 (0 for buckets without words)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, total = HashedWords(), np.zeros((SIZE, BUCKETS))
        for (text,) in rows_of(batches):
            own = _buckets(text, hashed)
            if len(own):
                spark = np.random.default_rng(int(own[:64].sum()) * 1_000_003 + len(own))
                present = np.unique(own)
                for place, sign in zip(spark.integers(0, SIZE, SPARKS), spark.choice((-1.0, 1.0), SPARKS), strict=True):
                    total[place, present] += sign
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in total)], ["bucket", *names])

    names = [f"v{i}" for i in range(SIZE)]
    sums = docs.select("text").mapInArrow(run, "bucket long, " + ", ".join(f"{n} double" for n in names))
    rows = sums.groupBy("bucket").agg(*(F.sum(n) for n in names)).collect()  # BUCKETS rows at most
    vectors = np.zeros((BUCKETS, SIZE))
    for bucket, *values in rows:
        vectors[bucket] = values
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def features(text: str | None, vectors: np.ndarray, hashed: HashedWords) -> np.ndarray:
    """A text as numbers: its pooled word vector, then measures of length, letters and repetition."""
    own = _buckets(text, hashed)
    raw = np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    letters = raw[65:91].sum() + raw[97:123].sum() + raw[128:].sum()
    n = max(1, len(own))
    counts = np.bincount(own, minlength=BUCKETS)
    pairs = np.unique(own[:-1] * BUCKETS + own[1:])
    form = (
        np.log1p(len(own)), raw[65:91].sum() / max(1, letters), letters / max(1, raw.sum()), raw[48:58].sum() / max(1, raw.sum()),
        counts.max() / n, np.count_nonzero(counts) / n, len(pairs) / n, raw[10] / n,
    )
    return np.concatenate([counts @ vectors / n, form])


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Word vectors, the network's layers and the temperature of its output."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _fit_network(x: np.ndarray, y: np.ndarray, steps: int = 3000, batch: int = 256) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moment, spread = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(x), min(batch, len(x)))
        w1, b1, w2, b2 = layers
        hidden = np.tanh(x[pick] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y[pick]) / len(pick)
        back = np.outer(error, w2) * (1 - hidden**2)
        slopes = (x[pick].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()]))
        for p, slope, m, v in zip(layers, slopes, moment, spread, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            p -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> QualityModel:
    """Fits the classifier: word vectors on all ``docs``, the network on those with a label.

    ``labels`` holds ids and 0 or 1; other and null labels are left out, as are
    all but ``FIT_ROWS`` labelled rows.  With one class only, or no labels, every
    text gets the share of label 1 (one half without labels).
    """
    vectors = word_vectors(docs)
    known = (
        labels.where(F.col(label_column).isin(0, 1))
        .select(F.col(id_column), F.col(label_column).cast("double").alias("label"))
        .orderBy(F.xxhash64(id_column), id_column, "label")
        .limit(FIT_ROWS)
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = HashedWords()
        for label, text in rows_of(batches):
            yield pa.RecordBatch.from_arrays([pa.array([label]), pa.array([features(text, vectors, hashed)])], ["label", "x"])

    rows = docs.select(id_column, "text").join(F.broadcast(known), id_column).select("label", "text").mapInArrow(run, "label double, x array<double>").collect()
    rows.sort(key=lambda row: (row.label, row.x))
    y = np.array([row.label for row in rows])
    if len(set(y.tolist())) < 2:
        odds = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        width = len(features(None, vectors, HashedWords()))
        flat = (np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([odds]))
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat, 1.0)
    x = np.array([row.x for row in rows])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    kept_back = np.random.default_rng(5).random(len(x)) < 0.2
    layers = _fit_network(((x - mean) / scale)[~kept_back], y[~kept_back])
    model = QualityModel(vectors, mean, scale, layers, 1.0)
    if not kept_back.any():
        return model
    logits = model.logits(x[kept_back])
    loss = lambda t: np.logaddexp(0, -np.where(y[kept_back] == 1, logits, -logits) / t).mean()
    return dataclasses.replace(model, temperature=float(min(np.geomspace(0.5, 8, 40), key=loss)))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """The probability that a text has label 1; null and empty texts get that of a text without words."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashed = HashedWords()
        for part in parts:
            found = [features(one, model.vectors, hashed) for (one,) in rows_of([pa.record_batch([part], ["text"])])]
            yield pa.array(model.probability(np.array(found)) if found else [], pa.float64())

    return score(text)
