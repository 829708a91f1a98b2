"""Near-duplicate documents by SimHash, found through an index in Gray order.

A document's fingerprint holds, bit by bit, what most hashes of its word runs say.
Two fingerprints that differ in at most ``most_bits`` bits agree in one of
``most_bits + 1`` slices at least.  So the index has one tree for each slice:
the slice's values are its top nodes, below them the fingerprints stand in
order of their Gray rank, in which neighbours differ in few bits.  Every
node keeps the bits that all its members share.  Two nodes whose shared bits
differ too often are passed over with all that is below them.

Links only have to tie groups together.  Fingerprints already in one group
are not compared again, so a crowd of near copies gives no more links than members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.components import connected_components
from lakeledger.llm.staging import staged
from lakeledger.llm.text import rows_of, spaced_words

SEED = 42
# Fingerprints in a lowest node, and pairs of such nodes compared at a time.
NODE = 64
PAIRS = 256


def fingerprint(words: list[bytes], size: int) -> int:
    """A bit is set if it is in over half the hashes of runs of ``size`` words; 0 without words."""
    if not words:
        return 0
    size, text = min(size, len(words)), b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in runs), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(spaced_words(text), size) for (text,) in rows_of([batch.select(["text"])])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "bits"])

    return run


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit value in Gray order; neighbouring places differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def slices(most_bits: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each slice: one more than bits may differ."""
    cuts = np.linspace(0, 64, most_bits + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted fingerprints with the same slice: their number, members and what these have in common."""
    number = TaskContext.get().partitionId() << 33
    for batch in filter(len, batches):
        tree, value, bits = (batch.column(name).to_numpy() for name in ("tree", "value", "bits"))
        starts = np.flatnonzero(np.append(True, (tree[1:] != tree[:-1]) | (value[1:] != value[:-1])))
        members = [part.tobytes() for part in np.split(bits, starts[1:])]
        yield pa.RecordBatch.from_pydict({
            "tree": tree[starts], "value": value[starts], "number": number + np.arange(len(starts)),
            "all_set": np.bitwise_and.reduceat(bits, starts), "any_set": np.bitwise_or.reduceat(bits, starts),
            "members": pa.array(members, pa.binary()),
        })
        number += len(starts)


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after positions ``a`` and ``b`` have been joined in pairs; a label is the smallest position of its group."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        target = np.arange(len(label))
        np.minimum.at(target, high, low)
        while (target != target[target]).any():
            target = target[target]
        label = target[label]


def _nodes(first: int, end: int) -> np.ndarray:
    """Positions ``first`` to ``end`` in rows of NODE; the last row repeats its last position."""
    return np.minimum(np.arange(first, first + -(-(end - first) // NODE) * NODE), end - 1).reshape(-1, NODE)


def links(left: np.ndarray, right: np.ndarray | None, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that tie together all that links join: within ``left``, or between both sides.

    Both are in Gray order.  There are fewer pairs than fingerprints.
    """
    values = left if right is None else np.concatenate([left, right])
    nodes = _nodes(0, len(left))
    others = nodes if right is None else _nodes(len(left), len(values))
    shared = [(np.bitwise_and.reduce(values[n], axis=1), np.bitwise_or.reduce(values[n], axis=1)) for n in (nodes, others)]
    (ones, some), (other_ones, other_some) = shared
    fixed = ~(ones ^ some)[:, None] & ~(other_ones ^ other_some)
    fits = np.bitwise_count((ones[:, None] ^ other_ones) & fixed) <= most_bits
    i, j = np.nonzero(np.triu(fits) if right is None else fits)
    near = np.argsort(j - i, kind="stable")  # groups close together in Gray order grow first
    label = np.arange(len(values))
    for start in range(0, len(near), PAIRS):
        a, b = nodes[i[near[start : start + PAIRS]]], others[j[near[start : start + PAIRS]]]
        one_group = (label[a] == label[a[:, :1]]).all(axis=1) & (label[b] == label[a[:, :1]]).all(axis=1)
        a, b = a[~one_group, :, None], b[~one_group, None, :]
        at, x, y = np.nonzero((np.bitwise_count(values[a] ^ values[b]) <= most_bits) & (label[a] != label[b]))
        label = merged(label, a[at, x, 0], b[at, 0, y])
    tied = np.flatnonzero(label != np.arange(len(values)))
    return values[tied], values[label[tied]]


def _links_of(most_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64),) * 2]
            for sides in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found.append(links(*(None if side is None else np.frombuffer(side, np.uint64) for side in sides), most_bits))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def fingerprint_links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``bits`` that tie together all those a chain of links joins."""
    tops = F.array(*(
        F.struct(F.lit(tree).alias("tree"), F.shiftrightunsigned("bits", first).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for tree, (first, width) in enumerate(slices(most_bits))
    ))
    order = ["tree", "value", "rank"]
    placed = distinct.select("bits", gray_rank(F.col("bits")).alias("rank"), F.explode(tops).alias("top")).select("top.*", "rank", "bits")
    groups = staged(
        placed.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_groups, "tree int, value long, number long, all_set long, any_set long, members binary"),
        "gray-groups",
    )
    alone = groups.where(F.length("members") > 8).select("members", F.lit(None).cast("binary").alias("others"))

    # A top node with many members is in several groups; those that share too little are passed over whole.
    parts = groups.select("tree", "value", F.struct("number", "all_set", "any_set").alias("g"))
    several = parts.groupBy("tree", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("tree", "value")
    parts = staged(parts.join(several, ["tree", "value"], "left_semi"), "split-groups")
    fixed = lambda g: F.bitwise_not(g["all_set"].bitwiseXOR(g["any_set"]))
    a, b = F.col("a"), F.col("b")
    differing = a["all_set"].bitwiseXOR(b["all_set"]).bitwiseAND(fixed(a)).bitwiseAND(fixed(b))
    pairs = (
        parts.withColumnRenamed("g", "a").join(parts.withColumnRenamed("g", "b"), ["tree", "value"])
        .where((a["number"] < b["number"]) & (F.bit_count(differing) <= most_bits))
        .select(a["number"].alias("left"), b["number"].alias("right"))
    )
    named = lambda number, members: groups.select(F.col("number").alias(number), F.col("members").alias(members))
    between = pairs.join(named("left", "members"), "left").join(named("right", "others"), "right").select("members", "others")
    return alone.unionByName(between).mapInArrow(_links_of(most_bits), "a long, b long")


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 5, most_bits: int = 4) -> DataFrame:
    """Per document: its id, its ``fingerprint`` as 16 hexadecimal digits and its ``component_id``.

    The fingerprint is taken over runs of ``shingle_words`` lower-cased words,
    repeats included; a text of fewer words is one run.  Null texts and texts
    without words have fingerprint 0, which links like any other.  Documents are
    linked if their fingerprints differ in at most ``most_bits`` bits, and
    ``component_id`` is the smallest id reachable over links.  Repeated rows each
    get a row; rows without an id get the smallest id of their group, or null if
    it has none.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), "text")
    id_type = docs.schema["id"].dataType.simpleString()
    marked = staged(docs.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, bits long"), "fingerprints")
    lowest = staged(marked.groupBy("bits").agg(F.min("id").alias("low")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(lowest.select("bits"), most_bits), "a", "b")
    grouped = lowest.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    component = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    found = staged(grouped.join(component, "component").select("bits", "component_id"), "fingerprint-groups")
    return marked.join(found, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
