"""Repairs of order line amounts.

Both repairs read the raw values of the same row: the price repair never sees
the repaired amount.  Use them together in one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions.text import col


def expected_amount(quantity: Column | str, price: Column | str) -> Column:
    return col(quantity) * F.abs(col(price))


def repair_amount(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Quantity times |price| when the amount is NULL, not positive or inconsistent; else the amount.

    A comparison with a NULL quantity or price is unknown, so a positive amount stays.
    """
    s = col(sales)
    expected = expected_amount(quantity, price)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is NULL or not positive.

    NULL when the quantity is 0 or NULL or the amount is NULL.
    """
    p = col(price)
    derived = F.call_function("div", col(sales), F.nullif(col(quantity), F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)
