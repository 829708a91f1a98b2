"""The conversation trie, SimHash groups and whitening against plain statements of what they return."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from plain import words

from lakeledger.llm import prefix_trie, simhash, whitening
from lakeledger.llm.queries import group_by_fingerprint, whiten_embeddings

TURNS = "conv_id long, turn int, role string, text string, key string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """(smallest member, depth) -> the other columns of the trie."""
    members: dict[tuple, list[int]] = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    out = {}
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(more[: len(other)] == other for more in members if len(more) > len(other))]
        ends = sorted(key for key in ids if len(conversations[key]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("shard_turns", [10, 1 << 20])
def test_trie_of_conversations(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(5)
    # Made-up chats: few different turns, so that many start alike; some are long, equal or empty.
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "né", "a:b"]))
    chats = {key: [turn() for _ in range(rng.randint(1, 5))] for key in range(90, 200)}
    long = [turn() for _ in range(70)]
    chats |= {300: long, 301: long[:40], 302: [*long[:33], ("user", "x")], 303: long} | {key: [("user", "hi")] for key in range(9, 30)}
    rows = [(key, i if i else None, role or None, text or None, "k") for key, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", "k"))
    empty = spark.createDataFrame([(5,), (90,), (7,), (None,)], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(7), empty).collect()
    expected = plain_trie(chats | {5: [], 7: []})
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def plain_fingerprint(text: str | None, size: int) -> int:
    own = words(text)
    runs = [" ".join(own[i : i + size]) for i in range(max(1, len(own) - size + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], most_bits: int) -> dict[int, int]:
    lowest = {key: key for key in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= most_bits]
    for _ in prints:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    return lowest


def test_fingerprint_groups(spark, copied_docs):
    texts = {r.doc_id: r.text for r in copied_docs.collect()}
    prints = {key: plain_fingerprint(text, 4) for key, text in texts.items()}
    groups = plain_groups(prints, 4)
    assert 10 < len(set(groups.values())) < len(groups)
    docs = copied_docs.selectExpr("*", "1 AS bits", "2 AS component")
    found = simhash.simhash_groups(docs, shingle_words=4).collect()
    assert {(r[0], r[1], r[2]) for r in found} == {(key, f"{prints[key]:016x}", groups[key]) for key in texts}
    assert len(found) == len(texts)
    assert simhash.simhash_groups(docs.limit(0)).collect() == []


def test_links_tie_groups_of_any_size(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 40, np.uint64)
    near = [c ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, rng.integers(1, 6), False).astype(np.uint64)) for c in centres for _ in range(60)]
    crowd = [centres[0] ^ np.uint64(i << 3) for i in range(500)]
    values = np.unique(np.concatenate([centres, near, crowd]).astype(np.uint64))
    prints = {i: int(v) for i, v in enumerate(values)}
    expected = plain_groups(prints, 3)
    rows = [(int(v),) for v in values.view(np.int64)]
    ties = simhash.fingerprint_links(spark.createDataFrame(rows, "bits long").repartition(5), 3).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    lowest = np.arange(len(values))
    a, b = (np.array([place[pair[side]] for pair in ties]) for side in (0, 1))
    assert all((prints[x] ^ prints[y]).bit_count() >= 1 for x, y in zip(a, b, strict=True))
    assert simhash.merged(lowest, a, b).tolist() == [expected[i] for i in range(len(values))]


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(6)
    matrix = np.round(rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 40 + 9)
    matrix[:, 6] = matrix[:, 0] + matrix[:, 1]  # one dimension less than it seems
    rows = [(i, row) for i, row in enumerate(matrix.tolist())] + [(1000 + i, matrix[0].tolist()) for i in range(200)]
    rows += [(-1, None), (-2, [1.0] * 6 + [None]), (-3, [float("nan")] * 7), (-4, [float("inf")] * 7), (-5, []), (-6, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").repartition(3)
    models, errors = whitening.fit_whitening(vectors, "v")
    model = models[7]
    values = np.linalg.eigvalsh(np.cov(np.unique(matrix, axis=0).T, bias=True))[::-1]
    assert len(model.variances) == 6 and np.allclose(model.variances, values[:6], rtol=1e-10)
    assert errors[7] < 1e-9 and len(models[2].variances) == 0
    white = {r.vec_id: r.whitened for r in whitening.whiten(models, vectors, "v").collect()}
    assert np.allclose(np.cov(np.array([white[i] for i in range(300)]).T, bias=True), np.eye(6), atol=1e-9)
    assert white[1001] == white[0]
    assert [white[i] for i in (-1, -2, -3, -4, -5, -6)] == [None] * 5 + [[]]
    assert whitening.fit_whitening(vectors.limit(0), "v") == ({}, {})


def test_jobs_over_tables(spark, tmp_path):
    rows = [(i, [float(x) / 3 for x in (i, i * i % 7, -i, 5)]) for i in range(40)] + [(99, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whiten_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(256 * np.array([row[1] for row in rows[:40]], np.float32).astype(float)).astype(int)
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in range(40) for c in (1, 2, 3)}
    assert all(r.deviation == ((40 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum() for r in found)
    assert all(r.n == 40 and r.identity_error < 1e-6 for r in found)
    spark.createDataFrame([(1, "a b c d e"), (2, None), (3, "A b c d e")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r[0], r[2]) for r in group_by_fingerprint(spark, str(tmp_path)).collect()} == {(1, 1), (2, 2), (3, 1)}
