"""Turns raw documents into sharded training text, one written stage after the other.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder of source tables for labels and test items.  All but the
last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.llm import mixing, near_duplicates, phrase_index, quality, sharding
from lakeledger.llm.queries import table
from lakeledger.llm.staging import short_lived_tables, staged

SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, takes for good."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; rows without an id stay."""
    found = near_duplicates.near_duplicates(docs)
    dropped = staged(found.where("not kept").select("doc_id").distinct(), "near-duplicates")
    left = docs.join(dropped, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no more than a trace of the benchmark."""
    index = phrase_index.build_phrase_index(docs)
    found = phrase_index.search_phrases(index, table(spark, sf_dir, "benchmark"))
    return docs.join(staged(found.where("contaminated").select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(mixing.mix_sources(docs)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each row lies: its document's id, size and text checksum, shard and place in the shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table of ``sf_dir``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    with short_lived_tables(spark):
        for name, stage in STAGES:
            with short_lived_tables(spark):
                docs = staged(stage(spark, docs, sf_dir), f"stage-{name}", keep=True)
        return staged(docs, "corpus", keep=True)
