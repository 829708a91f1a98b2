"""Near-duplicate documents, found with a forest of sorted MinHash signatures.

Every document becomes the set of its word shingles.  Equal sets collapse to
one.  Each distinct set has ``TREES`` MinHash signatures of ``DEPTH`` values;
each tree sorts all sets by its signature, so that sets sharing a long prefix
stand together.  Neighbours in an order are candidates.  In sparse regions they
share few values and in dense ones many, so the depth adapts to the region.
Where more sets share a prefix than a window holds, those closest to what most
of them have in common are candidates for all of them as well: a text from which
any number were copied is found by each copy.  Candidates whose sketches are too
far apart are dropped, the rest are confirmed on their full sets.

Sets that share a longer prefix with more others than a window holds, and are not
all in one group by then, are at last compared in full with all of those outside
their own group, block by block.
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
from lakeledger.llm.staging import short_lived_tables, staged
from lakeledger.llm.text import HashedWords, rows_of, shingles, spaced_words

TREES = 24
DEPTH = 5
# Neighbours on either side of a set in each order.
WINDOW = 4
# Sets standing for what a crowded region has in common.
HUBS = 16
# Shared leading values that make two sets neighbours.
LEAST_PREFIX = 2
# Shared leading values after which sets of different groups are all compared; sets that are
# 80 % alike share them in at least one order but for 3 cases in a million.
FULL_PREFIX = 4
# Shingles on either side of a block of such comparisons; each set counts as SET_COST more.
BLOCK_SHINGLES = 1 << 18
SET_COST = 256
# Parts that the rows of a region are dealt to when they meet its hubs.
SALTS = 16
# Sketches estimate similarity with this standard deviation at most; candidates may fall short by four of them.
SKETCH_ERROR = 0.5 / np.sqrt(TREES * DEPTH)
# A sketch keeps the four lowest bits of every value, so values that differ still agree in one of 16 cases.
CHANCE = 1 / 16
_SHIFTS = np.array([0, 4], np.uint8)
# Bits of the filter that leaves out texts without candidates; a fuller filter only lets more texts pass.
FILTER_BITS = 1 << 26

_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(members: np.ndarray) -> np.ndarray:
    """The smallest of all members under each of the hash functions, as 32-bit values."""
    low = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for start in range(0, len(members), 512):
        np.minimum(low, (members[start : start + 512, None] * _MULTIPLIERS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def packed_sketch(values: np.ndarray) -> bytes:
    """The four lowest bits of every value, two values in a byte."""
    return np.bitwise_or.reduce((values & 15).astype(np.uint8).reshape(-1, 2) << _SHIFTS, axis=1).tobytes()


def unpacked_sketches(packed: np.ndarray) -> np.ndarray:
    """One row of values from 0 to 15 for each row of packed bytes."""
    return (packed[:, :, None] >> _SHIFTS & 15).reshape(len(packed), -1)


def _signed(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = HashedWords()
        for batch in batches:
            ids, out = batch.column("id"), []
            for (text,) in rows_of([batch.select(["text"])]):
                members = shingles(hashed.of(spaced_words(text)), size)
                if len(members):
                    values = signature(members)
                    out.append(
                        (len(members), xxhash.xxh3_128_digest(members), values.astype(">u4").tobytes(), packed_sketch(values))
                    )
                else:
                    out.append((0, None, None, None))
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["id", "n_shingles", "set_id", "path", "sketch"]
            )

    return run


def hubs(sketches: np.ndarray) -> np.ndarray:
    """Positions of the sketches closest to what most of them have in common."""
    common = np.array([np.bincount(column).argmax() for column in sketches.T], np.uint8)
    return np.argsort(-(sketches == common).sum(axis=1), kind="stable")[:HUBS]


def fitting(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], least: float) -> np.ndarray:
    """Which pairs of (sketch, set size) may be as similar as ``least``."""
    low, high = np.minimum(left[1], right[1]), np.maximum(left[1], right[1])
    alike = (left[0] == right[0]).mean(axis=1) >= least + (1 - least) * CHANCE - 4 * SKETCH_ERROR
    return alike & (low >= least * high - 1e-9)


def neighbours(prefixes: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of candidate pairs among sets sorted by signature; pairs have equal rows in ``prefixes``.

    ``least`` is the similarity asked for; a pair also needs set sizes that allow it.
    """
    region = np.concatenate([[0], np.cumsum((prefixes[1:] != prefixes[:-1]).any(axis=1))])
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        fit = fitting((sketches[left], sizes[left]), (sketches[right], sizes[right]), least)
        found.append((left[fit], right[fit]))

    for step in range(1, min(WINDOW, len(prefixes) - 1) + 1):
        left = np.flatnonzero(region[:-step] == region[step:])
        compare(left, left + step)
    starts = np.flatnonzero(np.diff(region, prepend=-1))
    ends = np.append(starts[1:], len(region))
    for start, end in zip(starts[ends - starts > WINDOW + 1], ends[ends - starts > WINDOW + 1], strict=True):
        rows = np.arange(start, end)
        for hub in start + hubs(sketches[start:end]):
            compare(rows[rows != hub], np.full(end - start - 1, hub))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _bytes_of(column: pa.ChunkedArray) -> np.ndarray:
    """One row of bytes for each of the equally long values."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _candidates(least: float):
    """Candidate pairs (a, b), and hubs ``a`` of those regions that may go on in another batch or partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, piece = None, TaskContext.get().partitionId() << 33
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]).combine_chunks() if kept is not None else table
            first, piece = len(table) - len(batch), piece + 1
            kept = table.slice(max(0, len(table) - WINDOW))  # neighbours of the next batch's first rows
            prefixes = np.column_stack([table["tree"].to_numpy(), _bytes_of(table["path"])[:, : 4 * LEAST_PREFIX]])
            sketches = unpacked_sketches(_bytes_of(table["sketch"]))
            left, right = neighbours(prefixes, sketches, table["n_shingles"].to_numpy(), least)
            ids = table["set_id"].combine_chunks()
            yield pa.RecordBatch.from_pydict({"a": ids.take(pa.array(left)), "b": ids.take(pa.array(right))} | _no_hubs(len(left)))
            ends = {len(table) - 1} if first and (prefixes[first] != prefixes[first - 1]).any() else {first, len(table) - 1}
            for region in {prefixes[end].tobytes(): prefixes[end] for end in ends}.values():
                rows = first + np.flatnonzero((prefixes[first:] == region).all(axis=1))
                some = table.take(pa.array(rows[hubs(sketches[rows])]))
                yield pa.RecordBatch.from_pydict({
                    "a": some["set_id"].combine_chunks(), "b": pa.nulls(len(some), pa.binary()),
                    "region": pa.array([_region(*row) for row in zip(some["tree"].to_pylist(), some["path"].to_pylist(), strict=True)]),
                    "piece": pa.array([piece] * len(some), pa.int64()),
                    "n_shingles": some["n_shingles"].combine_chunks(), "sketch": some["sketch"].combine_chunks(),
                })

    return run


def _region(tree: int, path: bytes) -> bytes:
    return b"%02d" % tree + path[: 4 * LEAST_PREFIX]


def _no_hubs(n: int) -> dict[str, pa.Array]:
    types = {"region": pa.binary(), "piece": pa.int64(), "n_shingles": pa.int64(), "sketch": pa.binary()}
    return {name: pa.nulls(n, kind) for name, kind in types.items()}


def _hubs_of_region(table: pa.Table) -> pa.Table:
    """The hubs of all pieces of a region, from those of each; none if it has one piece."""
    if len(set(table["piece"].to_pylist())) < 2:
        table = table.slice(0, 0)
    else:
        table = table.take(pa.array(hubs(unpacked_sketches(_bytes_of(table["sketch"])))))
    return table.select(["region", "a", "n_shingles", "sketch"])


def _hub_pairs(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                rows = np.repeat(np.arange(len(batch)), batch["hubs"].value_lengths().to_numpy())
                b, sizes, sketches = batch["hubs"].flatten().flatten()
                own = unpacked_sketches(_bytes_of(batch["sketch"]))[rows], batch["n_shingles"].to_numpy()[rows]
                fit = pa.array(fitting(own, (unpacked_sketches(_bytes_of(sketches)), sizes.to_numpy()), least))
                yield pa.RecordBatch.from_arrays([batch["a"].take(pa.array(rows)).filter(fit), b.filter(fit)], ["a", "b"])

    return run


def hub_pairs(orders: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """Candidate pairs of the sets in regions of several pieces with the hubs of the whole region."""
    of_regions = staged(
        found.where("b is null").select("region", "piece", "a", "n_shingles", "sketch").groupBy("region")
        .applyInArrow(_hubs_of_region, "region binary, a binary, n_shingles long, sketch binary"),
        "hubs",
    )
    # Few regions have hubs.  Their names are short enough to broadcast, so that only their rows are shuffled.
    names = staged(of_regions.select("region").distinct(), "hub-regions")
    of_regions = (
        of_regions.groupBy("region").agg(F.collect_list(F.struct("a", "n_shingles", "sketch")).alias("hubs"))
        .select("region", "hubs", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    rows = orders.select(
        F.expr(f"concat(cast(lpad(cast(tree as string), 2, '0') as binary), substring(path, 1, {4 * LEAST_PREFIX}))").alias("region"),
        F.pmod(F.xxhash64("set_id"), F.lit(SALTS)).cast("int").alias("salt"),
        F.col("set_id").alias("a"), "n_shingles", "sketch",
    )
    met = rows.join(names, "region", "left_semi").join(of_regions, ["region", "salt"]).select("a", "n_shingles", "sketch", "hubs")
    return met.mapInArrow(_hub_pairs(least), "a binary, b binary").where("a <> b")


def _sets_of(size: int, filter_bytes: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, wanted = HashedWords(), np.frombuffer(filter_bytes, np.uint8)
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            some = np.flatnonzero(wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            for start in range(0, len(some), 256):
                ids, sets = [], []
                for (text,) in rows_of([batch.select(["text"]).take(pa.array(some[start : start + 256]))]):
                    members = shingles(hashed.of(spaced_words(text)), size)
                    ids.append(xxhash.xxh3_128_digest(members))
                    sets.append(members.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "members"])

    return run


def _filter_of(ids: DataFrame) -> bytes:
    """A bitmap of fixed size with a bit set for the hash of every id."""
    bit = F.col("bit") + 1  # Spark's bitmaps count from 1
    parts = (
        ids.select(_bit_of("id").alias("bit"))
        .groupBy(F.bitmap_bucket_number(bit).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    out = bytearray(FILTER_BITS // 8)
    for part, bits in parts:
        out[(part - 1) * 4096 : part * 4096] = bits
    return bytes(out)


def _bit_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _members_of(docs: DataFrame, named: DataFrame, size: int) -> DataFrame:
    """The full shingle set of every ``set_id`` in ``named``, whose ``id`` is that of a document; some others may come along."""
    sets = (
        docs.select(_bit_of("id").alias("bit"), "text")
        .mapInArrow(_sets_of(size, _filter_of(named)), "set_id binary, members array<long>")
        .groupBy("set_id")
        .agg(F.any_value("members").alias("members"))
    )
    return staged(sets, "candidate-sets")


def near_duplicate_links(docs: DataFrame, one_each: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of distinct shingle sets that are alike enough; few of those within a crowd of copies."""
    width = DEPTH * 4
    orders = one_each.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "set_id", "n_shingles", "path", "sketch"
    ).withColumn("path", F.expr(f"substring(path, tree * {width} + 1, {width})"))
    keys = ["tree", "path", "set_id"]
    found = staged(
        orders.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_candidates(percent / 100), "a binary, b binary, region binary, piece long, n_shingles long, sketch binary"),
        "candidates",
    )
    pairs = staged(
        found.where("b is not null").select("a", "b").unionByName(hub_pairs(orders, found, percent / 100))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "candidate-pairs",
    )
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(one_each.select("set_id", "id"), "set_id")
    sets = _members_of(docs, named, size)
    left = sets.select(F.col("set_id").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("members").alias("of_b"))
    both = pairs.join(right, "b").join(left, "a").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    return both.where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def shared_members(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left shares with each on the right."""
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    common = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 2048):
        part, ones = common[start : start + 2048], []
        for members, of in zip(flat, owner, strict=True):
            at = np.minimum(np.searchsorted(part, members), len(part) - 1)
            held = part[at] == members
            ones.append(np.zeros((of[-1] + 1, len(part)), np.float32))
            ones[-1][of[held], at[held]] = 1
        shared += ones[0] @ ones[1].T
    return shared.astype(np.int64)


def _links_of_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """One link for every two groups that have one in this block."""
        on_left = table["on_left"].to_numpy()
        sides = [table.filter(pa.array(on_left)), table.filter(pa.array(~on_left))]
        pairs = np.zeros((2, 0), int)
        if all(map(len, sides)):
            members = [[row.values.to_numpy() for row in side["members"]] for side in sides]
            sizes = [np.array([len(x) for x in side]) for side in members]
            shared = shared_members(*members)
            pairs = np.array(np.nonzero(100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)))
        a, b = (side["component"].take(pa.array(at)).to_pylist() for side, at in zip(sides, pairs, strict=True))
        links = sorted({(min(x, y), max(x, y)) for x, y in zip(a, b, strict=True) if x != y})
        return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})

    return run


def links_between_groups(docs: DataFrame, one_each: DataFrame, grouped: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of components whose sets stand in regions too crowded for a window.

    ``grouped`` has the ``component`` of each set in ``one_each``.  The sets of a
    region's largest component are compared with all others, but not with each
    other, so a crowd of copies in one group costs little.
    """
    spots = one_each.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "set_id", "id", "path", (F.col("n_shingles") + SET_COST).alias("cost")
    ).select(F.expr(f"xxhash64(tree, substring(path, tree * {DEPTH * 4} + 1, {4 * FULL_PREFIX}))").alias("region"), "set_id", "id", "cost")
    crowded = spots.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > WINDOW + 1).select("region")
    places = spots.join(staged(crowded, "crowded-regions"), "region").join(grouped.select("set_id", "component"), "set_id")
    group = F.xxhash64("component")
    mixed = places.groupBy("region").agg(F.min(group).alias("low"), F.max(group).alias("high")).where("low <> high").select("region")
    places = staged(places.join(staged(mixed, "mixed-regions"), "region"), "crowded-places")
    blocks = lambda cost: F.ceil(cost / BLOCK_SHINGLES).cast("int")
    largest = (
        places.groupBy("region", "component").agg(F.sum("cost").alias("cost")).groupBy("region")
        .agg(F.max_by("component", "cost").alias("largest"), F.max("cost").alias("most"), F.sum("cost").alias("all"))
        .select("region", "largest", blocks(F.col("most")).alias("of_largest"), blocks(F.col("all") - F.col("most")).alias("others"))
    )
    dealt = F.xxhash64("set_id")
    block = F.when(F.col("component") == F.col("largest"), F.col("others") + F.pmod(dealt, "of_largest")).otherwise(F.pmod(dealt, "others"))
    met = places.join(largest, "region").withColumn("block", block.cast("int")).select(
        "region", "set_id", "component",
        F.explode(F.expr("""concat(
            transform(sequence(0, least(block, others - 1)), i -> struct(i as i, block as j, false as on_left)),
            if(block < others, transform(sequence(block, others + of_largest - 1), j -> struct(block as i, j as j, true as on_left)), array())
        )""")).alias("at"),
    )
    members = _members_of(docs, places.select("set_id", "id").distinct(), size)
    return (
        met.select("region", "set_id", "component", "at.*").join(members, "set_id")
        .groupBy("region", "i", "j").applyInArrow(_links_of_block(percent), "a binary, b binary")
    )


def _components(docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Per distinct shingle set, the smallest id that links lead to."""
    one_each = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min_by(F.struct("n_shingles", "path", "sketch"), "id").alias("s"), F.min("id").alias("id")
    )
    one_each = staged(one_each.select("set_id", "id", "s.*"), "distinct-sets")
    groups = connected_components(near_duplicate_links(docs, one_each, size, percent), "a", "b")
    grouped = staged(
        one_each.select("set_id", F.col("id").alias("low")).join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id")),
        "grouped-sets",
    )
    joined = connected_components(links_between_groups(docs, one_each, grouped, size, percent), "a", "b")
    grouped = grouped.join(joined.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left").select(
        "set_id", "low", F.coalesce("joined", "component").alias("component")
    )
    component = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    return grouped.join(component, "component").select("set_id", "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of distinct shingles of
    ``shingle_words`` lower-cased words share at least ``percent`` % of their
    union; ``component_id`` is the smallest id reachable over links.  ``kept``
    is true where that is the document's own id.  A text of fewer words counts
    as one shingle; null texts and texts without words have no shingles and no
    links.  Repeated rows each get a row; a null id is reached by no smaller one
    and stays null.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), "text")
    id_type = docs.schema["id"].dataType.simpleString()
    signed = staged(
        docs.mapInArrow(_signed(shingle_words), f"id {id_type}, n_shingles long, set_id binary, path binary, sketch binary"), "signatures"
    )
    with short_lived_tables(docs.sparkSession):
        found = staged(_components(docs, signed, shingle_words, percent), "components", keep=True)
    return (
        signed.select("id", "n_shingles", "set_id")
        .join(found, "set_id", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
