"""Language identification and the language model, on texts they never saw and on odd ones."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from plain import made_up_text, words
from pyspark.sql import functions as F

from lakeledger.llm import language, language_model


@pytest.fixture(scope="module")
def two_languages(spark):
    """Made-up texts in two languages: one of the letters a-h, one of p-w."""
    rng = random.Random(6)
    other = str.maketrans("abcdefgh", "pqrstuvw")
    rows = []
    for i in range(300):
        text = made_up_text(rng, rng.randint(5, 60))
        rows.append((i, text.translate(other), "b") if i % 2 else (i, text, "a"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_new_texts(two_languages, copied_docs):
    profiles = language.fit_languages(two_languages.where("doc_id < 200"))
    found = two_languages.where("doc_id >= 200").select("lang", language.predicted_language(profiles).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 < r.p.similarity <= 1 for r in found)
    odd = copied_docs.select("text", language.predicted_language(profiles, least_similarity=0.0).alias("p")).collect()
    assert all((r.p.lang == "und") == (r.text is None or not any(c.isalpha() for c in r.text)) for r in odd)
    far = two_languages.select(language.predicted_language(profiles, least_similarity=1.01).alias("p")).collect()
    assert {r.p.lang for r in far} == {"und"}


def test_texts_of_an_unlearnt_language_are_rejected(two_languages):
    profiles = language.fit_languages(two_languages.where("lang = 'a'"))
    found = two_languages.select("lang", language.predicted_language(profiles).alias("p")).collect()
    assert all(r.p.lang == "und" for r in found if r.lang == "b")
    assert sum(r.p.lang == "a" for r in found if r.lang == "a") >= 148


def test_nothing_to_learn_a_language_from(two_languages):
    profiles = language.fit_languages(two_languages.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0].lang for r in two_languages.select(language.predicted_language(profiles)).collect()} == {"und"}


@pytest.mark.parametrize("carried", [language_model.CARRIED_COUNTS, 150])
def test_base_scores_match_counts(spark, copied_docs, monkeypatch, carried):
    monkeypatch.setattr(language_model, "CARRIED_COUNTS", carried)
    texts = {r.doc_id: r.text for r in copied_docs.collect()}
    tokens = {key: [*words(text), None] for key, text in texts.items()}
    counts = Counter(t for key, own in tokens.items() if key % 3 for t in own)
    model, table = language_model.fit_language_model(copied_docs.where("doc_id % 3 <> 0"))
    assert (model.total, model.distinct) == (sum(counts.values()), len(counts))
    rows = language_model.score_texts(copied_docs, model, table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
        base = sum(math.log10((counts[t] + 0.1) / (model.total + 0.1 * (model.distinct + 1))) for t in own)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_probabilities_are_normalised(copied_docs):
    model, _ = language_model.fit_language_model(copied_docs)
    assert len(set(model.classes)) > 1
    for before in np.random.default_rng(1).integers(0, model.start + 1, (20, language_model.CONTEXT)):
        numbers = np.concatenate([[*before, output] for output in range(model.start)])
        logs = model.log_probabilities(numbers)[:: language_model.CONTEXT + 1]
        assert (10.0**logs).sum() == pytest.approx(1, abs=1e-4)


def test_scores_do_not_depend_on_other_texts(copied_docs):
    model, _ = language_model.fit_language_model(copied_docs)
    texts = [np.random.default_rng(n).integers(0, model.start, n) for n in (1, 40_000, 3, 700)]
    assert model.text_scores(texts) == pytest.approx([model.text_scores([text])[0] for text in texts], rel=1e-5)


def test_more_text_gives_more_words_vectors_of_their_own(spark):
    """Made-up texts of 3,000 words in all, and ten times as many."""
    texts = spark.range(1000).select(F.concat_ws(" ", *(F.concat(F.lit(f"w{i}x"), F.col("id") % 50) for i in range(30))).alias("text"))
    few, many = (language_model.fit_language_model(texts.limit(n))[0] for n in (100, 1000))
    assert len(few.frequent) < len(many.frequent)


def test_model_uses_what_stands_before(two_languages):
    """Two languages in one training set: the words before tell which one comes next."""
    model, counts = language_model.fit_language_model(two_languages.where("doc_id < 200"))
    sums = language_model.score_texts(two_languages.where("doc_id >= 200"), model, counts).agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_empty_tables(two_languages):
    none = two_languages.limit(0)
    model, counts = language_model.fit_language_model(none)
    assert language_model.score_texts(none, model, counts).count() == 0
    assert language_model.score_texts(two_languages, model, counts).where("n_known > 0 or score >= 0").count() == 0
    assert none.select(language.predicted_language(language.fit_languages(none))).count() == 0
