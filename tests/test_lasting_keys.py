"""Surrogate keys that are extended batch by batch."""

from __future__ import annotations

import uuid

from lakeledger.plans.lasting_keys import extend_keys, natural_keys
from lakeledger.session import RunClock


def test_keys_stay_and_new_ones_follow(spark, scratch_dir):
    root = f"{scratch_dir}/keys-{uuid.uuid4().hex}"

    def extend(customers, products):
        rows = natural_keys(spark.createDataFrame(customers, "cst_id long, batch_id long"), spark.createDataFrame(products, "prd_key string, batch_id long"))
        found = extend_keys(spark, rows, root, RunClock.now()).collect()
        assert len({(r.dimension, r.natural_key) for r in found}) == len(found)
        return {(r.dimension[0], r.natural_key): (r.surrogate_key, r.first_batch_id) for r in found}

    # Made-up ids: 9 and 10 sort as numbers, product numbers without case and trailing spaces.
    first = extend([(10, None), (9, None), (9, None), (None, None)], [("BK-RD-b ", None), ("BK-RD-A", None), ("BK-RD-B", None), (None, None)])
    assert first == {("c", "9"): (1, None), ("c", "10"): (2, None), ("p", "A"): (1, None), ("p", "B"): (2, None)}
    later = [(1, 8), (10, 7), (5, 7), (5, 8)], [("AC-HE-A", 7), ("AC-HE-0", 8)]
    second = extend(*later)
    assert second == first | {("c", "5"): (3, 7), ("c", "1"): (4, 8), ("p", "0"): (3, 8)}
    assert extend(*later) == second == extend([], [])
