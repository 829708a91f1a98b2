"""The trie of conversations that start alike: one node for each distinct run of first turns.

Every turn becomes a hash of its role and text, and a conversation the row of its turns' hashes.
Equal conversations collapse to one row with their number.  The rows are dealt
to range shards; each is a matrix of turn ids, padded to equal width, that numpy
sorts.  Where a turn differs from that of the row above, all columns from there on
begin new nodes.  Rows of one node then stand together at every depth, and what is asked
of a node is a sum over its rows.  A node that goes on in the next shard is
recombined from its parts; only such nodes are shuffled again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged

# A turn in a row: two halves of a hash and the text's length in code points.
TURN = np.dtype([("id", ">u8", 2), ("chars", ">u4")])
# Columns of a matrix; longer conversations go on in further matrices.
WIDTH = 16
SHARD_TURNS = 1 << 20
NODE_SCHEMA = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``, the bytes of its turns in order."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    own = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", F.unhex(own).alias("own")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("t"))
    path = F.unhex(F.array_join(F.transform(in_order, lambda t: F.hex(t["own"])), ""))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def _written_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of conversations that end at one node, sorted, as text: one row for each run of them in a batch."""
    for batch in filter(len, batches):
        ends, ids = batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(ends)) if not i or ends[i] != ends[i - 1]]
        texts = [",".join(map(str, ids[a:b])).encode() for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_pydict({
            "end": pa.array([ends[i] for i in starts], pa.binary()), "first": pa.array([ids[i] for i in starts], pa.int64()),
            "ids": pa.array(texts, pa.binary()),
        })


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each ``end`` over its texts, which come in order, joined by commas."""
    end, digest = None, None
    for batch in batches:
        done = []
        for next_end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if next_end == end:
                digest.update(b"," + ids)
            else:
                done += [(end, digest.hexdigest())] if digest else []
                end, digest = next_end, hashlib.sha256(ids)
        yield _digest_rows(done)
    yield _digest_rows([(end, digest.hexdigest())] if digest else [])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"end": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string())})


def end_digests(rows: DataFrame) -> DataFrame:
    """Per distinct path, named by its hash ``end``: the digest of the sorted ids of the conversations that it is all of.

    A digest has to pass over all ids in order.  Sorting and writing them out is
    spread over tasks, even for a path that very many conversations share.
    """
    ids = rows.select(F.unhex(F.md5("path")).alias("end"), "conv_id")
    texts = ids.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(_written_ids, "end binary, first long, ids binary")
    return texts.repartition("end").sortWithinPartitions("end", "first").mapInArrow(_digests, "end binary, ends_sha256 string")


def sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct rows of turn ids, and how many turns each shares with the row above it.

    ``ids`` holds all rows one after the other.  A row that ends stands before those that go on.
    """
    ids = np.vstack([ids, np.zeros((1, 2), ids.dtype)])  # the last one pads
    order, shared = np.arange(len(lengths)), np.zeros(len(lengths), int)
    # Places whose rows are still equal to another one's, and the groups of equal ones.
    at, group, depth = order.copy(), np.zeros(len(lengths), int), 0
    while len(at):
        rows, column = order[at], depth + np.arange(WIDTH)
        matrix = ids[np.where(column < lengths[rows, None], starts[rows, None] + column, len(ids) - 1)].reshape(len(rows), -1)
        by = np.lexsort([*matrix.T[::-1], group])
        order[at], matrix = rows[by], matrix[by].reshape(len(rows), WIDTH, 2)
        begins = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
        together = group[1:] == group[:-1]
        shared[at[1:]] += np.where(together, WIDTH - begins.sum(axis=1), 0)
        equal = np.concatenate([[False], together & ~begins[:, -1], [False]])
        left = equal[1:] | equal[:-1]
        at, group, depth = at[left], np.cumsum(~equal[:-1])[left], depth + WIDTH
    return order, shared


def _prefix_keys(turns: np.ndarray, depth: int) -> list[bytes]:
    """A hash for each run of first turns, from none to ``depth`` of them."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for i in range(depth + 1):
        keys.append(digest.digest())
        digest.update(turns[i : i + 1].tobytes())
    return keys


def nodes_of_shard(table: pa.Table) -> pa.Table:
    """The nodes of one shard's rows.

    ``before`` and ``after`` say how many turns the shard's first and last row
    share with the neighbouring shard, -1 if there is none.  Nodes up to these depths are only
    parts: they have a ``key`` that is the same in all shards, as have their children a ``parent_key``.
    """
    paths = table["path"].to_pylist()
    lengths = np.array([len(p) // TURN.itemsize for p in paths])
    turns = np.frombuffer(b"".join(paths), TURN)
    starts = np.cumsum(lengths) - lengths
    order, shared = sorted_rows(turns["id"].astype(np.uint64), starts, lengths)
    starts, lengths = starts[order], lengths[order]
    conv_id, n_convs = (table[name].to_numpy()[order] for name in ("conv_id", "n_convs"))
    ends = table["ends_sha256"].combine_chunks().take(pa.array(order))
    before, after = table["before"][0].as_py(), table["after"][0].as_py()
    shared[0] = before
    # A row that the next one goes on from is no leaf.
    is_leaf = np.append(shared[1:], after) < lengths
    chars = np.concatenate([[0], np.cumsum(turns["chars"], dtype=np.int64)])

    def chars_from(turn: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Code points of each row's turns from number ``turn`` (from 1) to its end."""
        return chars[starts[rows] + lengths[rows]] - chars[starts[rows] + np.maximum(turn, 1) - 1]

    first_keys, last_keys = (
        _prefix_keys(turns[starts[row] : starts[row] + depth], depth) for row, depth in ((0, before), (-1, after))
    )
    out, parent_of_row, parents = [], np.zeros(len(order), int), None
    rows, depth = np.arange(len(order)), 0
    while len(rows):
        begins = shared[rows] < depth
        begins[0] = True
        at = np.flatnonzero(begins)
        top = rows[at]
        saved = n_convs[rows] * chars_from(depth, rows) - chars_from(np.maximum(shared[rows] + 1, depth), rows)
        keys = np.full(len(at), None, object)
        if depth <= before:
            keys[0] = first_keys[depth]
        if depth <= after:
            keys[-1] = last_keys[depth]
        node = {
            "key": keys,
            "depth": np.full(len(at), depth),
            "conv_id": np.minimum.reduceat(conv_id[rows], at),
            "n_convs": np.add.reduceat(n_convs[rows], at),
            "n_children": np.add.reduceat(((lengths[rows] > depth) & (shared[rows] <= depth)).astype(int), at),
            "n_leaves": np.add.reduceat(is_leaf[rows].astype(int), at),
            "saved_tokens": np.add.reduceat(saved, at),
            # Only a node's first row can end with it.
            "end": np.where((lengths[top] == depth) & (shared[top] < depth), top, -1),
            "parent_key": parents["key"][parent_of_row[top]] if parents else np.full(len(at), None, object),
            "parent_conv_id": parents["conv_id"][parent_of_row[top]] if parents else np.full(len(at), -1),
        }
        out.append(node)
        parents = node
        parent_of_row[rows] = np.cumsum(begins) - 1
        depth += 1
        rows = rows[lengths[rows] >= depth]
    node = {name: np.concatenate([part[name] for part in out]) for name in out[0]}
    no_parent = (node["depth"] == 0) | np.array([key is not None for key in node["parent_key"]])
    return pa.table({
        "key": pa.array(node["key"], pa.binary()), "parent_key": pa.array(node["parent_key"], pa.binary()),
        "depth": node["depth"], "conv_id": node["conv_id"], "parent_conv_id": pa.array(node["parent_conv_id"], pa.int64(), mask=no_parent),
        **{name: node[name] for name in SUMS}, "ends_sha256": ends.take(pa.array(node["end"], mask=node["end"] < 0)),
    })


def _shared_with_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each shard's first and last row share with the last and first row beside it."""

    def shared(a: bytes | None, b: bytes | None) -> int:
        if a is None or b is None:
            return -1
        x, y = (np.frombuffer(path[: min(len(a), len(b))], np.uint8).reshape(-1, TURN.itemsize) for path in (a, b))
        return int(np.append((x != y).any(axis=1), True).argmax())

    for batch in batches:
        rows = list(zip(*(batch.column(name).to_pylist() for name in ("low", "high", "before", "after")), strict=True))
        yield pa.RecordBatch.from_pydict({
            "shard": batch.column("shard"), "before": pa.array([shared(r[0], r[2]) for r in rows], pa.int32()),
            "after": pa.array([shared(r[1], r[3]) for r in rows], pa.int32()),
        })


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct run of first turns of a conversation, from the empty one on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; turns are equal
    if role and text are, null counting as empty.  They stand in order of ``turn``, null first;
    those with equal numbers, repeated rows included, all stay, in an order that depends on their
    content alone.  Rows without ``conv_id`` take no part.  ``conversations`` may list further ones,
    without any turns.  Without conversations there are no nodes.  A conversation is one row of one task, of 20 bytes a turn.

    A node is named by its ``depth`` and by the smallest ``conv_id`` that starts with it.  ``n_leaves``
    counts the nodes without children in its subtree, itself included, and ``saved_tokens`` the code
    points that need not be read again if all conversations share the nodes of its subtree.
    ``ends_sha256`` is the digest of the sorted, comma-joined ids of the conversations that end there.
    """
    rows = staged(conversation_rows(turns, conversations), "conversation-rows")
    paths = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").cast("long").alias("conv_id"))
    paths = staged(paths.withColumn("end", F.unhex(F.md5("path"))).join(end_digests(rows), "end").drop("end"), "distinct-conversations")
    n_turns = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    shards = 1 + n_turns // TURN.itemsize // SHARD_TURNS
    placed = staged(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "trie-shards")
    beside = Window.orderBy("shard")  # one row for each shard
    edges = placed.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.withColumns({"before": F.lag("high").over(beside), "after": F.lead("low").over(beside)})
    edges = staged(edges.mapInArrow(_shared_with_neighbours, "shard int, before int, after int"), "shard-edges")
    parts = staged(placed.join(edges, "shard").groupBy("shard").applyInArrow(nodes_of_shard, NODE_SCHEMA), "trie-parts")

    columns = [c for c in parts.columns if c not in ("key", "parent_key")]
    joined = parts.where("key is not null").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *(F.sum(name).alias(name) for name in SUMS), F.min("ends_sha256").alias("ends_sha256"),
    )
    joined = staged(joined, "joined-nodes")
    nodes = parts.where("key is null").unionByName(joined)
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    below = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent_key is null").select(*columns).unionByName(below.select(*columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
