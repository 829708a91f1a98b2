"""A positional index of documents' words, and the search for passages of test items in it.

The index is a table of segments.  A segment covers some hundred thousand words
of consecutive documents and holds, per distinct word, the sorted positions at
which it stands.  A passage is found by taking the positions of its rarest word
and asking, word by word from rare to frequent, which of them have the other
word at its place.  Any number of test sets can be searched in one index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged
from lakeledger.llm.text import HashedWords, alphanumeric_words, rows_of

# A segment is closed at the first document that takes it past so many words.
SEGMENT_WORDS = 500_000
# Test items are searched in blocks of so many words, so that what each task holds stays bounded.
BLOCK_WORDS = 2_000_000


def _segment(ids: list, words: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
    lengths = np.array([len(w) for w in words], np.int64)
    # One free position after each document keeps passages from running into the next one.
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    places = np.arange(lengths.sum()) + np.repeat(np.arange(len(words)), lengths)
    terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(places):
        hashes = np.concatenate(words)
        order = np.argsort(hashes, kind="stable")
        terms, counts = np.unique(hashes[order], return_counts=True)
        places = places[order]
    binary = lambda values, kind: pa.array([values.astype(kind).tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([ids], pa.list_(id_type)), pa.array([starts], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
         binary(terms, np.uint64), binary(counts, np.int32), binary(places, np.int32)],
        ["ids", "starts", "lengths", "terms", "counts", "places"],
    )


def build_phrase_index(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Writes the positional index of all texts to the shared folder; null texts have no words."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, ids, words, held = HashedWords(), [], [], 0
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            for key, text in rows_of([batch]):
                ids.append(key)
                words.append(hashed.of(alphanumeric_words(text)))
                held += len(words[-1])
                if held >= SEGMENT_WORDS or len(ids) >= SEGMENT_WORDS // 10:
                    yield _segment(ids, words, kind)
                    ids, words, held = [], [], 0
        if ids:
            yield _segment(ids, words, kind)

    columns = f"ids array<{id_type}>, starts array<long>, lengths array<long>, terms binary, counts binary, places binary"
    return staged(docs.select(F.col(id_column).alias("id"), "text").mapInArrow(run, columns), "phrase-index")


class Passages:
    """Distinct passages to look for: runs of ``window`` words of each item, or all its words if it has fewer."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        hashed, of = HashedWords(), {}
        for item, text in items:
            words = hashed.of(alphanumeric_words(text))
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                of.setdefault(words[start : start + size].tobytes(), set()).add(item)
        self.items = [tuple(sorted(x for x in names if x is not None)) for names in of.values()]
        self.sizes = np.array([len(key) // 8 for key in of], np.int64)
        self.words = np.zeros((len(of), max(self.sizes, default=1)), np.uint64)
        for row, key in zip(self.words, of, strict=True):
            row[: len(key) // 8] = np.frombuffer(key, np.uint64)

    def find(self, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Matches in a segment: passage numbers, and per match the places of its words (-1 beyond its end).

        With ``slack`` over 0, each word may stand up to so many places away
        from where the phrase has it, seen from its rarest word: a proximity match.
        """
        none = np.zeros(0, np.int64), np.zeros((0, self.words.shape[1]), np.int64)
        if not len(terms) or not len(self.sizes):
            return none
        counts = counts.astype(np.int64)
        row = np.minimum(np.searchsorted(terms, self.words), len(terms) - 1)
        inside = np.arange(self.words.shape[1]) < self.sizes[:, None]
        frequency = np.where(inside, np.where(terms[row] == self.words, counts[row], 0), np.iinfo(np.int64).max)
        able = np.flatnonzero(frequency.min(axis=1) > 0)
        if not len(able):
            return none
        row, order = row[able], np.argsort(frequency[able], axis=1, kind="stable")
        first = np.concatenate([[0], np.cumsum(counts)])
        width = int(places.max()) + 1 + 2 * (slack + self.words.shape[1])
        # Postings as one sorted list: every word's places follow those of the word before.
        postings = np.repeat(np.arange(len(terms), dtype=np.int64), counts) * width + places + self.words.shape[1] + slack
        each = np.arange(len(able))
        rarest = row[each, order[:, 0]]
        many = counts[rarest]
        match = np.repeat(each, many)
        nth = np.arange(len(match)) - np.repeat(np.cumsum(many) - many, many)
        begin = places[first[rarest][match] + nth].astype(np.int64) - order[match, 0]
        found = np.full((len(match), self.words.shape[1]), -1, np.int64)
        found[np.arange(len(match)), order[match, 0]] = begin + order[match, 0]
        for step in range(1, self.words.shape[1]):
            word = order[match, step]
            asked = word < self.sizes[able][match]
            base = row[match, word] * width + self.words.shape[1] + slack
            at = np.searchsorted(postings, base + begin + word - slack)
            place = postings[np.minimum(at, len(postings) - 1)] - base
            holds = (at < len(postings)) & (np.abs(place - begin - word) <= slack)
            found[np.arange(len(match))[asked], word[asked]] = place[asked]
            keep = holds | ~asked
            match, begin, found = match[keep], begin[keep], found[keep]
        return able[match], found


def _hits(passages: Passages, slack: int, block: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, ids, starts, lengths, terms, counts, places in rows_of([batch]):
                starts, n_docs = np.array(starts, np.int64), len(ids)
                number, found = passages.find(
                    np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int32), np.frombuffer(places, np.int32), slack
                )
                doc = np.searchsorted(starts, found.max(axis=1), side="right") - 1
                if slack:  # words of a loose match must share its document
                    same = np.searchsorted(starts, np.where(found < 0, found.max(axis=1)[:, None], found).min(axis=1), side="right") - 1 == doc
                    number, found, doc = number[same], found[same], doc[same]
                hit = np.unique(found[found >= 0])
                owner = np.searchsorted(starts, hit, side="right") - 1
                items: dict[int, set] = {}
                for d, n in np.unique(np.column_stack([doc, number]), axis=0).tolist():
                    items.setdefault(d, set()).update(passages.items[n])
                shown = np.arange(n_docs) if block == 0 else np.unique(owner)
                cut = np.searchsorted(owner, np.arange(n_docs + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment] * len(shown), pa.int64()), pa.array(shown, pa.int64()),
                     pa.array([ids[d] for d in shown], batch.schema.field("ids").type.value_type),
                     pa.array([lengths[d] for d in shown], pa.int64()),
                     pa.array([hit[cut[d] : cut[d + 1]] - starts[d] for d in shown], pa.list_(pa.int64())),
                     pa.array([sorted(items.get(int(d), ())) for d in shown], pa.list_(pa.string()))],
                    ["segment", "ordinal", "id", "n_words", "places", "items"],
                )

    return run


def search_phrases(
    index: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", window: int = 13, slack: int = 0
) -> DataFrame:
    """Per indexed document: its id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the document's words inside any passage of an item, where a
    passage is ``window`` consecutive words of the item, or the whole item if it
    has fewer; ``items`` are the ids, as sorted strings, of the items found.
    ``slack`` over 0 also finds passages whose words moved by up to so many
    places.  A document is contaminated if at least one word in 20 is hit.
    Items without words are never found, items with a null id count as hits but
    are not named, and items with the same text or id are found together.
    """
    index = index.withColumn("segment", F.monotonically_increasing_id())
    index = index.select("segment", "ids", "starts", "lengths", "terms", "counts", "places")
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    items = items.select(F.col(item_column).cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_WORDS)
    block_of = F.pmod(F.xxhash64("text"), F.lit(blocks))
    columns = f"segment long, ordinal long, id {id_type}, n_words long, places array<long>, items array<string>"
    found = None
    for block in range(blocks):
        rows = (tuple(row) for row in items.where(block_of == block).toLocalIterator())
        part = index.mapInArrow(_hits(Passages(rows, window), slack, block), columns)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("segment", "ordinal").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    n_hit = F.size("places").cast("long")
    return found.select(
        F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"), "items",
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
