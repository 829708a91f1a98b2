"""Documents made up for the tests, with odd rows."""

from __future__ import annotations

import random

import pytest
from plain import made_up_text, varied
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("source", StringType())])
ODD_TEXTS = [None, "", " \t\n", "one", "One", "two words", "é è ü x \U0001f600", "...", "a b c d", "A  b\nC d", "x " * 30_000]


@pytest.fixture(scope="session")
def copied_docs(spark):
    """Made-up texts with exact copies and copies with a few to many words changed."""
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for group in range(25):
        first = made_up_text(rng, rng.randint(8, 300))
        texts.append(first)
        texts += [varied(first, min(edits, len(first.split()) // 3), rng) for edits in range(group % 12)]
        texts += [first.upper()] * (group % 3)
    rng.shuffle(texts)
    rows = [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
