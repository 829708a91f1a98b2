"""Runnable jobs over a folder of training-data tables; each takes (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import (
    language,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    phrase_index,
    quality,
    sharding,
    simhash,
    vector_search,
    whitening,
)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def id_remainder(parts: int) -> Column:
    """Deals documents into parts by the CRC-32 of their id, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times all words."""
    mixed = mixing.mix_sources(table(spark, source, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_test_passages(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document repeats passages of 13 words from benchmark items."""
    index = phrase_index.build_phrase_index(table(spark, source, "documents"))
    found = phrase_index.search_phrases(index, table(spark, source, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document, learnt from labels of two thirds of the ids."""
    docs, held_out = table(spark, source, "documents"), id_remainder(3) == 1
    labels = table(spark, source, "labels").where(~held_out)
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words, directly or over others."""
    return near_duplicates.near_duplicates(table(spark, source, "documents"), shingle_words=4)


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard among 40 of near equal bytes, and its place there."""
    placed = sharding.assign_shards(table(spark, source, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the ids."""
    docs, held_out = table(spark, source, "documents"), id_remainder(3) == 1
    profiles = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(profiles, least_similarity=0.0).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.similarity").alias("score"))


def extract_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, source, "pages")
    found = pages.select("page_id", "url", main_text.main_text(main_text.fit_page_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def score_with_language_model(spark: SparkSession, source: str) -> DataFrame:
    """The log probability of every document by a language model learnt from nine tenths of the ids."""
    docs, held_out = table(spark, source, "documents"), id_remainder(10) == 0
    model, counts = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def search_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.search_vectors(table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0)


def group_by_fingerprint(spark: SparkSession, source: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its group of documents at most four bits apart."""
    return simhash.simhash_groups(table(spark, source, "documents"), shingle_words=4)


def whiten_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The four strongest whitened components of every embedding, taken in steps of 1/256.

    ``deviation`` is the squared distance from the mean, times the square of the
    number ``n`` of distinct vectors; null where that is too large for a long.
    """
    embeddings = table(spark, source, "embeddings").where(whitening.is_finite("embedding"))
    vectors = embeddings.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    models, errors = whitening.fit_whitening(vectors, "x", components=4)
    about = spark.createDataFrame(
        [
            (length, m.count, [int(s) for s in m.sums], (m.variances / m.total_variance).tolist(), errors[length])
            for length, m in models.items() if len(m.variances)
        ],
        "length int, n long, sums array<long>, shares array<double>, identity_error double",
    )
    from_mean = F.zip_with("x", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (
        whitening.whiten(models, vectors, "x").join(F.broadcast(about), F.size("x") == F.col("length"))
        .select("vec_id", "n", deviation.alias("deviation"), "identity_error", F.posexplode(F.arrays_zip("whitened", "shares")))
        .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", F.col("col.shares").alias("explained"), "identity_error")
    )
