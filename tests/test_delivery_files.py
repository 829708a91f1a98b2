"""Delivery files read back into lines must equal the lines they were written from."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import pytest

from lakeledger.sources.delivery_files import read_delivery_files
from lakeledger.sources.raw import read_extract_lines

from support import assert_same_rows, data_set_dir


@pytest.mark.parametrize("block_bytes", [None, 512])
def test_files_round_trip_to_lines(spark, data_root, scratch_dir, block_bytes):
    source = data_set_dir(data_root, "sf0.01")
    lines = read_extract_lines(spark, source)
    files = defaultdict(list)
    for r in lines.collect():
        files[(r.batch_id, r.file_name)].append((r.line_no, r.line))
    root = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    for (batch, name), numbered in files.items():
        path = f"{root}/batch_id={batch}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for _, line in sorted(numbered)))

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if block_bytes:
        # Small blocks split every file over several tasks, which line numbering must survive.
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    try:
        got = [tuple(r) for r in read_delivery_files(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [tuple(r) for r in lines.select("batch_id", "file_name", "line_no", "line").collect()]
    assert_same_rows(got, expected)


def test_files_are_listed_by_delivery_and_opened_once(spark, scratch_dir):
    root = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    texts = {"attempt=1/crm/a.csv": "x\ny\n", "attempt=2/crm/a.csv": "z\n", "attempt=1/crm/a.txt": "no\n", "attempt=1/b.csv": "no\n",
             "attempt=1/crm/old/c.csv": "no\n"}
    for name, text in texts.items():
        path = f"{root}/batch_id=7/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
    lines = read_delivery_files(spark, root, attempts=True)
    expected = [(7, "crm/a.csv", 1, 1, "x"), (7, "crm/a.csv", 1, 2, "y"), (7, "crm/a.csv", 2, 1, "z")]
    assert_same_rows([tuple(r) for r in lines.collect()], expected)
    assert "FileScan text" not in lines._jdf.queryExecution().executedPlan().toString()
