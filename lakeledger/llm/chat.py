"""Conversations as single training texts, with typed content and a loss mask.

A turn's content is an ordered list of parts: text, or an image, an audio clip or
a document that is kept elsewhere.  Text is written as it is, other parts as
placeholders; what they refer to and how many tokens they will take is recorded
beside the text, in the same order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, SAYS, END = "<|role|>", "<|says|>", "<|end|>"
# Tokens that a part of each kind takes if it doesn't say so itself.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1500}
PART_TYPE = "array<struct<kind:string,text:string,reference:string,tokens:int>>"

# What follows the first bracket of a control string, of this template or of other common ones.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """Puts one more backslash behind the first bracket of every control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def text_part(text: Column) -> Column:
    """The content of a turn that is only text; null is empty."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("tokens"),
    )).cast(PART_TYPE)


def _content(parts: Column) -> Column:
    """The parts of a turn as one text; text that no other part separates is escaped together, as it could join into a control string."""

    def is_text(part: Column) -> Column:
        return F.coalesce(part["kind"] == "text", F.lit(True))

    def add(written: Column, part: Column) -> Column:
        known = part["kind"].rlike("^[a-z_]+$") & ~part["kind"].isin("role", "says", "end")
        placeholder = F.concat(F.lit("<|"), F.when(known, part["kind"]).otherwise("other"), F.lit("|>"))
        return F.when(
            is_text(part), F.struct(written["done"].alias("done"), F.concat(written["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))
        ).otherwise(F.struct(F.concat(written["done"], escaped(written["text"]), placeholder).alias("done"), F.lit("").alias("text")))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, add, lambda written: F.concat(written["done"], escaped(written["text"])))


def format_conversations(turns: DataFrame, part_tokens: Mapping[str, int] = PART_TOKENS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``parts`` or
    ``text``.  Turns stand in order of ``turn``, null first; those with equal
    numbers, repeated rows included, all stay, in order of role and content.  A
    null role is empty, a part without a kind is text, and one of a kind that
    isn't a plain word is written as ``other``.  ``loss`` says for each turn whether its content is
    trained on: that of the assistant is.  A conversation is one text and so one
    row of one task.
    """
    parts = F.col("parts") if "parts" in turns.columns else text_part(F.col("text"))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(parts, F.array().cast(PART_TYPE)).alias("parts"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def written(t: Column) -> Column:
        return F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(SAYS), _content(t["parts"]), F.lit(END))

    others = F.filter(F.flatten(F.transform("turns", lambda t: t["parts"])), lambda p: p["kind"] != "text")
    usual = F.create_map(*(F.lit(x) for pair in part_tokens.items() for x in pair))
    attachments = F.transform(
        others, lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), F.coalesce(p["tokens"], usual[p["kind"]], F.lit(1)).alias("tokens"))
    )
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", written), "").alias("formatted"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("loss"),
        attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs ``role`` and ``text``."""
    # The text ends with an end mark, so the last piece is empty.
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            unescaped(F.substring_index(F.substr(piece, F.lit(len(ROLE) + 1)), SAYS, 1)).alias("role"),
            unescaped(F.substring_index(piece, SAYS, -1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and sums up what was read and what the loss covers."""
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    trained = F.filter(F.arrays_zip("turns", "loss"), lambda t: t["loss"])
    loss_text = F.array_join(F.transform(trained, lambda t: t["turns"]["text"]), "")
    all_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_text, 256).alias("turns_sha256"),
        loss_text.alias("loss_text"), F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars",
    )
