"""The language of a text, by the nearest of several typical texts per language.

A text is a vector of hashed letter trigrams, weighed by how few texts hold them
and scaled to length 1.  Each language is several centroids, clustered from
texts of known language.  A text belongs to the language of the nearest one, or
to none if even that is too far away.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged
from lakeledger.llm.text import rows_of

TRIGRAMS = 4096
CENTROIDS = 4
# Texts per language that the centroids are clustered from at most, those with the smallest id hashes.
FIT_TEXTS = 500
UNKNOWN = "und"

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram occurs in the lower-cased letters of a text."""
    raw = f" {text or ''} ".lower().encode("utf-8", "surrogatepass").translate(_LETTERS)
    raw = np.frombuffer(b" ".join(raw.split()).join((b" ", b" ")), np.uint8).astype(np.uint32)
    codes = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    return np.bincount(codes * np.uint32(2654435761) >> np.uint32(20), minlength=TRIGRAMS)


@dataclasses.dataclass(frozen=True)
class LanguageProfiles:
    """Trigram weights, and centroids with the language of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    # Per centroid, the least similarity of a text that its language takes.
    least: tuple[float, ...] = ()

    def vectors(self, texts: Iterable[str | None]) -> np.ndarray:
        rows = np.array([np.log1p(trigram_counts(text)) for text in texts]).reshape(-1, TRIGRAMS) * self.weights
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clustered(rows: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Up to ``CENTROIDS`` mean directions of the rows, started far from each other."""
    centres = rows[:1]
    while len(centres) < min(CENTROIDS, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.array([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _least_similarity(vectors: np.ndarray, centres: np.ndarray) -> float:
    """Half the similarity that all but the farthest hundredth of a language's own texts reach; texts without trigrams don't count."""
    nearest = (vectors @ centres.T).max(axis=1)[vectors.any(axis=1)]
    return float(np.quantile(nearest, 0.01)) / 2 if len(nearest) else 0.0


def fit_languages(docs: DataFrame, id_column: str = "doc_id", language_column: str = "lang") -> LanguageProfiles:
    """Learns from all rows of ``docs`` that have a language; without any, every text is unknown.

    Trigram weights count all of them, centroids are clustered from a bounded part.
    """
    known = docs.where(F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(language_column).alias("lang"), "text"
    )

    def holding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(TRIGRAMS, np.int64), 0
        for (text,) in rows_of(batches):
            held += trigram_counts(text) > 0
            n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TRIGRAMS + 1)), pa.array(np.append(held, n))], ["trigram", "texts"])

    held = np.zeros(TRIGRAMS + 1)
    for trigram, texts in known.select("text").mapInArrow(holding, "trigram long, texts long").groupBy("trigram").sum("texts").collect():
        held[trigram] = texts
    weights = np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1
    profiles = LanguageProfiles(weights, np.zeros((0, TRIGRAMS)), ())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = staged(known.select("id", "lang").withColumn("turn", turn).where(F.col("turn") <= FIT_TEXTS).select("id", "lang"), "fit-texts")

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in rows_of(batches):
            row = profiles.vectors([text])[0].astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([row.tobytes()])], ["lang", "x"])

    rows = known.join(chosen, ["id", "lang"]).select("lang", "text").mapInArrow(sampled, "lang string, x binary").collect()
    by_language: dict[str, list[bytes]] = {}
    for lang, x in sorted(rows):
        by_language.setdefault(lang, []).append(x)
    centres = {lang: _clustered(np.frombuffer(b"".join(x), np.float32).reshape(len(x), -1)) for lang, x in by_language.items()}
    if not centres:
        return profiles
    least = {lang: _least_similarity(np.frombuffer(b"".join(by_language[lang]), np.float32).reshape(len(by_language[lang]), -1), c) for lang, c in centres.items()}
    of_centroid = [lang for lang, c in centres.items() for _ in c]
    return LanguageProfiles(weights, np.vstack(list(centres.values())), tuple(of_centroid), tuple(least[lang] for lang in of_centroid))


def predicted_language(profiles: LanguageProfiles, text: Column | str = "text", least_similarity: float | None = None) -> Column:
    """A struct of ``lang`` and ``similarity``, the cosine to the nearest centroid (0 to 1).

    The language is ``und`` for null texts, texts without a letter, and those
    too far from every language: those whose similarity is below
    ``least_similarity``, or by default below what the nearest language's own
    texts have taught.  With 0 every text with letters gets a learnt language.
    """

    @F.arrow_udf("struct<lang:string,similarity:double>")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            langs, scores = [], []
            for start in range(0, len(part), 256):
                texts = part.slice(start, 256).to_pylist()
                near = profiles.vectors(texts) @ profiles.centroids.T if profiles.languages else np.zeros((len(texts), 1))
                for text, row in zip(texts, near, strict=True):
                    best, lettered = int(row.argmax()), text is not None and any(map(str.isalpha, text))
                    score = min(1.0, max(0.0, float(row[best]))) if lettered else 0.0
                    known = lettered and profiles.languages and score >= (profiles.least[best] if least_similarity is None else least_similarity)
                    langs.append(profiles.languages[best] if known else UNKNOWN)
                    scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "similarity"])

    return predict(text)
