"""Generated rows against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeledger.functions import dates
from lakeledger.functions.amounts import repair_amount, repair_price

small_ints = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


def expected_repair(s, q, p):
    """The repair rules in plain Python, with SQL's NULL logic spelled out."""
    product = None if q is None or p is None else q * abs(p)
    if s is None or s <= 0:
        amount = product
    elif product is not None and s != product:
        amount = product
    else:
        amount = s
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            price = None
        else:
            price = int(s / q)  # truncated toward zero
    else:
        price = p
    return amount, price


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(small_ints, small_ints, small_ints), min_size=1, max_size=60))
def test_repairs_match_the_rule(spark, rows):
    df = spark.createDataFrame(rows, "s INT, q INT, p INT")
    got = [tuple(r) for r in df.select(repair_amount("s", "q", "p"), repair_price("s", "q", "p")).collect()]
    assert got == [expected_repair(*r) for r in rows]


def expected_date(code):
    if code is None or code == 0 or len(str(code)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(code), "%Y%m%d").date()
    except ValueError:
        return "invalid"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-99_999_999, max_value=999_999_999),
                          st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: int(d.strftime("%Y%m%d")))),
                min_size=1, max_size=60))
def test_lenient_integer_dates_match_the_rule(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "v INT")
    got = [r[0] for r in df.select(dates.int_to_date("v", strict=False)).collect()]
    assert got == [None if expected_date(c) == "invalid" else expected_date(c) for c in codes]
    valid = [c for c in codes if expected_date(c) != "invalid"]
    strict = spark.createDataFrame([(c,) for c in valid], "v INT").select(dates.int_to_date("v")).collect()
    assert [r[0] for r in strict] == [expected_date(c) for c in valid]
