"""Mixing of sources to target weights, counted in words.

Each source gets a share of the mix by its weight, at most ``repeats`` times its
own words.  Whole passes over a source come first.  What is left of its target
is filled by weighted sampling without replacement: every document draws an
exponential key, divided by its quality, and those with the smallest keys are
taken until their words reach the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# Symbols that prose seldom holds; texts full of them are drawn later.
SYMBOLS = "#$%&*!|<>{}[]~^_=\\"
# Keys fall into so many ranges per source; only the range in which the target is reached gets sorted.
KEY_RANGES = 4096


def text_quality() -> Column:
    """A weight from 0.05 to 1 that falls with the share of symbols in the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1)))


def _source_key() -> Column:
    # Sorts by code point with null last, and joins null with null.
    return F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))


def drawn(docs: DataFrame, id_column: str = "doc_id", seed: int = 7, quality: Column | None = None) -> DataFrame:
    """Each row as ``doc``, with ``mix_source``, ``mix_size`` in words and ``mix_key``, the document's exponential key."""
    even = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.select(
        F.struct("*").alias("doc"),
        _source_key().alias("mix_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("mix_size"),
        (-F.log(even) / (text_quality() if quality is None else quality)).alias("mix_key"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Adds each source's ``target`` to one row (mix_source, source_size) per source.

    Sources in order of their names weigh ``weights``, over and over.  Together
    they get ``share`` times all words; none gets more than ``repeats`` times its
    own, and what that leaves over goes to the others by weight.  That is one
    level for all, ``target = min(cap, level * weight)``: with the sources that
    fill up first in front, the level is the largest of what remains after each
    for the weights that remain.
    """
    turn = F.row_number().over(Window.orderBy("mix_source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    every = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "mix_source")
    full = F.sum("cap").over(by_fill) - F.col("cap")
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(by_fill) + F.col("weight")
    total = F.sum("source_size").over(every) * float(min(share, repeats))
    return (
        rows.withColumn("level", (total - full) / open_weight)
        .withColumn("target", F.least("cap", F.greatest(F.max("level").over(every), F.lit(0.0)) * F.col("weight")))
        .select("mix_source", "source_size", "target")
    )


def source_plan(records: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Per source: its size and target, whole ``passes``, and ``last_key``, the largest key taken once more."""
    part = F.floor(KEY_RANGES * (1 - F.exp(-F.col("mix_key")))).cast("int")
    records = staged(records.select("mix_source", "mix_size", "mix_key", part.alias("part")), "mix-keys")
    parts = staged(records.groupBy("mix_source", "part").agg(F.sum("mix_size").alias("words")), "mix-ranges")
    sizes = parts.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = (
        source_targets(sizes, weights, share, repeats)
        .withColumn("passes", passes.cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    until = F.sum("words").over(Window.partitionBy("mix_source").orderBy("part"))
    crossed = (
        parts.withColumn("before", until - F.col("words"))
        .join(targets, "mix_source")
        .where("before < rest and rest <= before + words")
        .select("mix_source", "part", "before", "rest")
    )
    upto = F.sum("mix_size").over(Window.partitionBy("mix_source").orderBy("mix_key")) - F.col("mix_size") / 2 + F.col("before")
    last = (
        records.join(crossed, ["mix_source", "part"])
        .withColumn("fits", upto <= F.col("rest"))
        .groupBy("mix_source")
        .agg(F.max(F.when(F.col("fits"), F.col("mix_key"))).alias("fitting"), F.min("mix_key").alias("first"))
    )
    # Without a fitting key in the range, all keys below the range are taken.
    below = F.coalesce("fitting", F.col("first") * (1 - 1e-15))
    return staged(
        targets.join(last, "mix_source", "left").select(
            "mix_source", "source_size", "target", "passes",
            F.coalesce(below, F.when(F.col("rest") > 0, F.lit(float("inf"))).otherwise(-1.0)).alias("last_key"),
        ),
        "mix-plan",
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: float = 2,
    seed: int = 7,
    quality: Column | None = None,
) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    Documents are taken whole; a source's words end up within half a document of
    its target.  Null and empty texts have no words.  A null source is a source
    of its own.  Rows with one id are taken together.  Columns of ``docs`` named
    like the four new ones are replaced.
    """
    rows = drawn(docs, id_column, seed, quality)
    plan = source_plan(rows, weights, share, repeats)
    copies = F.col("passes") + (F.col("mix_key") <= F.col("last_key")).cast("int")
    new = {"size": F.col("mix_size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies}
    own = [F.col("doc")[name].alias(name) for name in docs.columns if name not in new]
    return rows.join(plan, "mix_source").select(*own, *(value.alias(name) for name, value in new.items()))


def repeated(mixed: DataFrame) -> DataFrame:
    """Every row as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
