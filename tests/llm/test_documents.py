"""The operators of the document pipeline against plain statements of their results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from plain import made_up_text, near_duplicate_groups, passage_hits, words
from pyspark.sql import functions as F

from lakeledger.llm import mixing, near_duplicates, phrase_index, quality, sharding
from lakeledger.llm.components import connected_components


def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in df.collect()}


def changed(first, places, rng):
    """The text with new words at some places not changed before, too far apart to share a run of four words."""
    own = list(first)
    for i in rng.sample([i for i in range(4, len(own) - 4, 8) if not own[i].startswith("changed")], places):
        own[i] = f"changed{rng.randint(0, 10**9)}"
    return " ".join(own)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(copied_docs, size):
    found = near_duplicates.near_duplicates(copied_docs, shingle_words=size)
    want = near_duplicate_groups({r.doc_id: r.text for r in copied_docs.collect()}, size, 80)
    assert by_id(found, "n_shingles", "component_id") == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.collect())


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "A b c d e F")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, found.select("doc_id", "component_id").collect())) == sorted(
        map(str, spark.createDataFrame([(1, 1), (1, 1), (None, 1), (None, None), (2, 1)], "doc_id long, component_id long").collect())
    )


def test_crowd_around_one_text(spark):
    """Copies that resemble the text they were made from more than each other still join its group."""
    rng = random.Random(8)
    first = made_up_text(rng, 200).split()
    texts = [" ".join(first)]
    for _ in range(300):
        own = list(first)
        for i in rng.sample(range(0, 200, 8), 4):
            own[i] = f"changed{rng.randint(0, 10**9)}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, shingle_words=4).where("component_id <> 0").count() == 0


def test_crowd_larger_than_a_batch(spark):
    """However the rows are cut into batches and partitions, each copy meets the text it was made from."""
    rng = random.Random(9)
    first = made_up_text(rng, 200).split()
    docs = spark.createDataFrame(list(enumerate([" ".join(first), *(changed(first, 4, rng) for _ in range(600))])), "doc_id long, text string")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 10)
    try:
        assert near_duplicates.near_duplicates(docs, shingle_words=4).where("component_id <> 0").count() == 0
    finally:
        spark.conf.set(batch, before)


def test_pairs_among_texts_of_one_template(spark):
    """Two texts just over 80 % alike are found among hundreds that are each less than 80 % alike."""
    rng = random.Random(10)
    template, texts = made_up_text(rng, 400).split(), []
    for _ in range(300):
        own = {place: f"changed{rng.randint(0, 10**9)}" for place in rng.sample(range(4, 396, 8), 16)}
        for places in (list(own)[:11], [*list(own)[:5], *list(own)[11:]]):
            texts.append(" ".join(own[i] if i in places else word for i, word in enumerate(template)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs, shingle_words=4), "component_id")
    assert found == {i: (i // 2 * 2,) for i in range(len(texts))}


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (5, 4), (139, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 140), 300]}
    assert dict(map(tuple, found)) == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("window", [3, 13])
@pytest.mark.parametrize("block_words", [phrase_index.BLOCK_WORDS, 60])
def test_passages_match_a_plain_search(spark, copied_docs, monkeypatch, window, block_words):
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrase_index, "SEGMENT_WORDS", 900)
    texts = {r.doc_id: r.text for r in copied_docs.collect()}
    rng = random.Random(1)
    items = {"7": None, "8": "", "9": "ONE", "10": "x x x", "11": made_up_text(rng, 40)}
    for number, key in enumerate(rng.sample(sorted(texts), 20)):
        own = words(texts[key])
        items[str(20 + number)] = " ".join(own[len(own) // 3 : len(own) // 3 + rng.randint(1, 30)][:30])
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = phrase_index.search_phrases(phrase_index.build_phrase_index(copied_docs), table, window=window)
    want = passage_hits(texts, items, window)
    assert by_id(found, "n_words", "n_hit", "items") == want
    assert by_id(found, "contaminated") == {k: (0 < h and n <= 20 * h,) for k, (n, h, _) in want.items()}


def test_moved_words_are_found_with_slack(spark):
    docs = spark.createDataFrame([(1, "u a b x c d v"), (2, "a b c d"), (3, "d c b a"), (4, "a b"), (5, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    index = phrase_index.build_phrase_index(docs)
    hits = lambda slack: {k for k, (n,) in by_id(phrase_index.search_phrases(index, items, slack=slack), "n_hit").items() if n}
    assert hits(0) == {2} and hits(1) == {1, 2} and hits(6) == {1, 2, 3}


def test_mix_reaches_its_targets(copied_docs):
    mixed = mixing.mix_sources(copied_docs.withColumns({name: F.lit("clash") for name in ("size", "passes", "mix_key", "mix_source", "doc")}))
    rows = mixed.collect()
    assert len(rows) == copied_docs.count() and {r.copies for r in rows} <= {0, 1, 2}
    assert all(r["size"] == len(words(r.text)) for r in rows)
    sizes, targets = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        targets[r.source] = r.target
    assert {r.source: r.source_size for r in rows} == sizes
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2, 3], strict=False))
    level = max(targets[s] / weights[s] for s in sizes)
    assert all(targets[s] == pytest.approx(min(2 * sizes[s], level * weights[s])) for s in sizes)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
    assert sorted(map(str, mixing.mix_sources(copied_docs).select("doc_id", "copies").collect())) == sorted(
        map(str, mixed.select("doc_id", "copies").collect())
    )
    assert mixing.repeated(mixed).count() == sum(r.copies for r in rows)


def test_mix_prefers_good_documents(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("a").alias("source"))
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.25)
    taken = mixing.mix_sources(docs, share=0.3, quality=good).where("copies = 1").groupBy((F.col("doc_id") % 2).alias("odd")).count()
    counts = dict(map(tuple, taken.collect()))
    assert counts[0] + counts[1] == 1200 and counts[0] > 2.5 * counts[1]


def test_shards_are_even_and_gapless(spark, copied_docs):
    placed = sharding.assign_shards(copied_docs, 5).collect()
    assert len(placed) == copied_docs.count()
    places, loads = {}, {}
    for r in placed:
        places.setdefault(r.shard, []).append(r.slot)
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(loads.values()) - min(loads.values()) <= max(r["size"] for r in placed)


def test_added_shard_only_takes(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sizes = sharding.slot_sizes(sharding.slot_records(docs))
    before = sharding.build_slot_map(sizes, 4)
    after = {r.virtual_slot: r for r in sharding.add_shard(before, sizes).collect()}
    assert {r.version for r in after.values()} == {2}
    moved = {s for r in before.collect() if after[s := r.virtual_slot].shard != r.shard}
    assert {after[s].shard for s in moved} == {4}
    assert sum(r.bytes for r in sizes.collect() if r.virtual_slot in moved) == pytest.approx(20_000 * 20 / 5, rel=0.02)


def test_quality_on_texts_it_never_saw(spark, copied_docs):
    """Made-up texts: good ones are words, bad ones are full of symbols."""
    rng = random.Random(2)
    texts = [made_up_text(rng, rng.randint(20, 80)) for _ in range(400)]
    rows = [(i, t if i % 3 else t.replace(" ", "$$ "), int(i % 3 > 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 250").select("doc_id", "quality"))
    scored = docs.select("doc_id", "quality", quality.quality_score(model).alias("score")).where("doc_id >= 250").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) > 0.95 * len(scored)
    odd = copied_docs.select(quality.quality_score(model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels(spark, copied_docs):
    labels = spark.createDataFrame([(1, None), (2, 5)], "doc_id long, quality int")
    model = quality.fit_quality(copied_docs.withColumn("label", F.lit("clash")), labels)
    assert {r[0] for r in copied_docs.select(quality.quality_score(model)).collect()} == {0.5}


def test_empty_tables(spark, copied_docs):
    none = copied_docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert phrase_index.search_phrases(phrase_index.build_phrase_index(none), none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.assign_shards(none, 3).count() == 0


def test_sketches_survive_packing():
    values = np.random.default_rng(1).integers(0, 1 << 32, (3, 120), dtype=np.uint32)
    packed = np.frombuffer(b"".join(near_duplicates.packed_sketch(row) for row in values), np.uint8).reshape(3, -1)
    assert packed.shape == (3, 60)
    assert (near_duplicates.unpacked_sketches(packed) == values % 16).all()
