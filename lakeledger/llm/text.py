"""Words and hashes of texts, shared by the operators that read whole documents.

Texts are handled as UTF-8 bytes: lower-casing bytes changes A-Z only, and
splitting bytes separates at the six ASCII white-space characters only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Every byte but a-z, 0-9 and those of non-ASCII characters becomes a space; A-Z become a-z.
_ALPHANUMERIC = bytes(
    b if b >= 0x80 or chr(b) in "abcdefghijklmnopqrstuvwxyz0123456789" else ord(chr(b).lower()) if 65 <= b <= 90 else 32
    for b in range(256)
)
# Hashes kept at a time by a HashedWords; beyond it the cache starts anew.
CACHE_WORDS = 500_000


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased words between white space; no words for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; no words for a null text."""
    return text.encode("utf-8", "surrogatepass").translate(_ALPHANUMERIC).split() if text else []


class HashedWords(dict):
    """64-bit hashes of words, remembered while the same words come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit of the result depends on every bit before it."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; of all words together if there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i : len(hashes) - size + 1 + i]) + np.uint64(i + 1)
    return np.unique(runs)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values, one column slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)
