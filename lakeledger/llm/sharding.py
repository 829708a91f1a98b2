"""Documents dealt to shards of near equal size through a fixed number of virtual slots.

Every document's id is hashed to one of ``SLOTS`` slots for good.  A map from
slots to shards is all that decides where documents lie: it is built from the
bytes in each slot, stored with a version, and edited, slot by slot, when shards
are added, so most documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged

SLOTS = 4096
# Bytes that a record takes besides its text.
RECORD_BYTES = 16


def slot_records(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's id, ``size`` in bytes, ``text_crc32`` and ``virtual_slot``; a null text has no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col(id_column),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and records of each slot that has any: ``SLOTS`` rows at most."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def _placed(slots: DataFrame, loads, version: int) -> DataFrame:
    """Gives the slots of one array, largest first, each to the shard that holds least by then."""
    state = F.struct(loads.alias("loads"), F.expr("cast(array() as array<struct<virtual_slot:int,shard:int>>)").alias("placed"))

    def place(so_far, slot):
        least = (F.array_position(so_far["loads"], F.array_min(so_far["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(so_far["loads"], lambda load, i: F.when(i == least, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(so_far["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), least.alias("shard")))).alias("placed"),
        )

    return slots.select(F.explode(F.aggregate("slots", state, place)["placed"]).alias("placed")).select(
        "placed.*", F.lit(version).alias("version")
    )


def _largest_first():
    entry = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes")
    return F.array_sort(F.collect_list(entry)).alias("slots")


def build_slot_map(sizes: DataFrame, shards: int) -> DataFrame:
    """The first version of the map: (virtual_slot, shard, version), shards of near equal bytes."""
    return _placed(sizes.agg(_largest_first()), F.array_repeat(F.lit(0).cast("long"), shards), 1)


def add_shard(slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """The next version of the map with one shard more, which takes slots from the others and gives none.

    From every old shard go its smallest slots, as long as what it gives stays
    within its share of the new one.
    """
    shards, version = slot_map.agg(F.max("shard") + 1, F.max("version") + 1).first()
    given = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
    total = F.sum("bytes").over(Window.partitionBy("shard"))
    return slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot",
        F.when(given * (shards + 1) <= total, F.lit(shards)).otherwise(F.col("shard")).alias("shard"),
        F.lit(version).alias("version"),
    )


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """Per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0 without gaps.

    Shards hold near equal bytes.  Rows that repeat, or have no id, each get a
    place of their own; rows of one id always share a shard.  No documents give
    no rows.  Other columns of ``docs`` are ignored.
    """
    records = staged(slot_records(docs, id_column), "slot-records")
    sizes = slot_sizes(records)
    slot_map = build_slot_map(sizes, shards)
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("records")
    # One row per slot: never more than SLOTS.
    placed = staged(slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", before.alias("before")), "slot-map")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_column, "text_crc32", "size")) - 1
    return records.withColumn("within", within).join(F.broadcast(placed), "virtual_slot").select(
        id_column, "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot")
    )
