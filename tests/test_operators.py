"""Operators against brute-force equivalents, and the shape of the plans they produce."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeledger.operators.dedup import latest_per_key
from lakeledger.operators.grouping import collated_sums
from lakeledger.operators.joins import lookup_join
from lakeledger.operators.nearest import first_above
from lakeledger.operators.numbering import dense_keys
from lakeledger.plans.silver import clean_sales, customer_rank_order
from lakeledger.session import RunClock
from lakeledger.sources.raw import read_raw_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def skewed(spark):
    """10,000 rows where one key holds a third of them, some NULL keys and exact copies."""
    base = spark.range(10_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("key"),
        (F.col("id") % 7).alias("v"),
    )
    return base.unionAll(base.where(F.col("key") == "HOT").limit(500))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffled_lookup_equals_plain_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [("HOT", 1), ("HOT", 2), ("k1", 3), ("k2", 4), (None, 5), ("absent", 6)], "lkey STRING, payload INT"
    )
    shuffled = lookup_join(skewed, lookup, F.col("key"), F.col("lkey"), how, max_broadcast_rows=0)
    plain = skewed.join(lookup, F.col("key") == F.col("lkey"), how)
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, plain.collect()))


def test_hot_keys_copies_and_missing_keys_spread_over_tasks(spark):
    """Half the rows are copies of one row and a third have no key; no task of the join may hold most of them."""
    rows = spark.range(600_000).select(
        F.when(F.col("id") % 6 < 3, "HOT").when(F.col("id") % 6 == 3, F.col("id").cast("string")).alias("key")
    )
    lookup = spark.range(1000).select(F.col("id").cast("string").alias("lkey")).union(spark.sql("SELECT 'HOT'"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = lookup_join(rows, lookup, F.col("key"), F.col("lkey"), "left", max_broadcast_rows=0)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(per_task) == 600_000 and max(per_task) < 0.3 * 600_000


def test_lookup_join_without_broadcast_equals_broadcast(spark, skewed):
    lookup = spark.createDataFrame([("HOT", 1), ("k7", 2)], "lkey STRING, payload INT")
    a = lookup_join(skewed, lookup, F.col("key"), F.col("lkey"), "left", max_broadcast_rows=0)
    b = lookup_join(skewed, lookup, F.col("key"), F.col("lkey"), "left")
    assert "BroadcastHashJoin" in plan_of(b)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_keys_equal_global_row_number(spark, skewed, partitions):
    df = skewed.repartition(partitions)
    order = [F.col("key").asc_nulls_first(), F.col("v").asc_nulls_first()]
    numbered = dense_keys(df, order, "n")
    keys = sorted(r.n for r in numbered.collect())
    assert keys == list(range(1, skewed.count() + 1))
    # Same (key, v) multiset at each position as the single-task window.
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    got = {(r.n, r.key, r.v) for r in numbered.collect()}
    assert got == {(r.n, r.key, r.v) for r in expected.collect()}
    assert "Exchange" not in plan_of(numbered) and "Window" not in plan_of(numbered)


def test_dense_keys_of_empty_input(spark):
    empty = spark.createDataFrame([], "k BIGINT")
    assert dense_keys(empty, [F.col("k")], "n").count() == 0


def test_latest_per_key_limits_before_the_shuffle(spark, data_root):
    raw = read_raw_table(spark, f"{data_root}/sf0.001", "crm_cust_info")
    latest = latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_rank_order())
    latest.collect()
    plan = plan_of(latest)
    assert "WindowGroupLimit" in plan
    assert latest.count() == raw.where(F.col("cst_id").isNotNull()).select("cst_id").distinct().count()


def test_clean_sales_is_one_narrow_projection(spark, data_root):
    raw = read_raw_table(spark, f"{data_root}/sf0.001", "crm_sales_details")
    plan = plan_of(clean_sales(raw, RunClock.now()))
    assert "Exchange" not in plan
    for python_operator in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_operator not in plan


def test_collated_sums_merge_case_and_trailing_space_variants(spark):
    df = spark.createDataFrame(
        [("Germany", 1), ("GERMANY ", 2), ("germany", None), (None, 4), ("n/a", 5), ("N/A", None)],
        "label STRING, amount INT",
    )
    got = {tuple(r) for r in collated_sums(df, ["label"], {"total": "amount"}).collect()}
    assert got == {("GERMANY ", 3), (None, 4), ("N/A", 5)}
    partial = collated_sums(df, ["label"], {"total": "amount"})
    partial.collect()
    assert "HashAggregate" in plan_of(partial)


@pytest.mark.parametrize("partitions, hot_group_rows", [(1, 100), (4, 100), (16, 100), (4, 1_000_000)])
def test_next_in_group_equals_window_lead(spark, partitions, hot_group_rows):
    from lakeledger.operators.versions import with_next_in_group

    # One group holds most rows so that range partitioning splits it; NULL groups and tied starts included.
    # A low hot_group_rows sends the large groups (and the NULL group) down the split path.
    df = spark.range(3000).select(
        F.when(F.col("id") % 5 == 0, F.concat(F.lit("g"), (F.col("id") % 40).cast("string")))
        .when(F.col("id") % 71 == 0, F.lit(None))
        .otherwise(F.lit("HOT"))
        .alias("grp"),
        (F.col("id") % 900).alias("start"),
        F.col("id").alias("tie"),
    )
    # Exact copies inside the large group, which a sort alone could not split.
    df = df.unionAll(df.where(F.col("grp") == "HOT").limit(400)).repartition(partitions)
    order = [F.col("start").asc_nulls_first(), F.col("tie").asc_nulls_first()]
    got = with_next_in_group(df, F.col("grp"), order, F.col("start"), "nxt", hot_group_rows=hot_group_rows)
    expected = df.withColumn("nxt", F.lead("start").over(Window.partitionBy("grp").orderBy(*order)))
    assert Counter(tuple(r) for r in got.select("grp", "start", "tie", "nxt").collect()) == \
        Counter(tuple(r) for r in expected.select("grp", "start", "tie", "nxt").collect())


def test_dense_keys_spread_a_large_group_of_copies(spark):
    from lakeledger.operators import copies

    # 3,000 copies of one row among 2,000 distinct rows; small limits force the weighted path.
    df = spark.range(3000).select(F.lit("same").alias("k"), F.lit(1).alias("v")).unionAll(
        spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit(2).alias("v"))
    )
    original_chunk = copies.COPY_CHUNK
    copies.COPY_CHUNK = 700
    try:
        numbered = dense_keys(df, [F.col("k"), F.col("v")], "n", copy_limit=10)
        rows = numbered.collect()
    finally:
        copies.COPY_CHUNK = original_chunk
    assert sorted(r.n for r in rows) == list(range(1, 5001))
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k", "v")))
    assert {(r.n, r.k, r.v) for r in rows} == {(r.n, r.k, r.v) for r in expected.collect()}


def test_expand_copies_in_chunks(spark):
    from lakeledger.operators.copies import COPIES, collapse_copies, expand_copies

    df = spark.createDataFrame([("a",)] * 2500 + [("b",)] * 3 + [(None,)] * 2, "k STRING")
    collapsed = collapse_copies(df)
    assert {(r.k, r[COPIES]) for r in collapsed.collect()} == {("a", 2500), ("b", 3), (None, 2)}
    expanded = expand_copies(collapsed, "i", chunk=1000).collect()
    assert sorted((r.k or "", r.i) for r in expanded) == sorted(
        [("a", i) for i in range(2500)] + [("b", i) for i in range(3)] + [("", i) for i in range(2)]
    )


def test_first_above_looks_past_partitions_without_marks(spark):
    keys = [(f"{i:04d}",) for i in range(0, 1000)]
    marks = [("0000", 1), ("0001", 2), ("0500", 3), ("0990", 4)]
    frames = spark.createDataFrame(keys, "k STRING"), spark.createDataFrame(marks, "k STRING, m INT")
    got = {r.k: r.m for r in first_above(*frames, "k", "m").collect()}
    assert got == {k: next((m for mark, m in marks if mark > k), None) for (k,) in keys}
