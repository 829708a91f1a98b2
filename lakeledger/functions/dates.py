"""Date rules: integer ``yyyyMMdd`` codes, calendar days and an upper bound."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions.text import col


def has_eight_digits(c: Column | str) -> Column:
    """True when the integer's decimal text is exactly 8 characters long (a sign counts)."""
    c = col(c)
    return c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)


def int_to_date(c: Column | str, strict: bool = True) -> Column:
    """Parse an integer ``yyyyMMdd`` date code.

    NULL, 0 and values whose text is not 8 characters long give NULL.  Any
    other value must spell a calendar date: with ``strict`` the job fails on
    one that does not (``20230230``), otherwise it gives NULL.  The strict
    form builds the date arithmetically, which keeps it inside generated code.
    """
    c = col(c)
    usable = c.isNotNull() & (c != 0) & has_eight_digits(c)
    if not strict:
        return F.when(usable, F.try_to_date(c.cast("string"), "yyyyMMdd"))
    year = F.floor(c / 10_000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    built = F.when(c > 0, F.make_date(year, month, day))
    failure = F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), c.cast("string"))).cast("date")
    return F.when(~usable, F.lit(None).cast("date")).otherwise(F.coalesce(built, failure))


def calendar_date(c: Column | str) -> Column:
    """The calendar day of a timestamp, time of day dropped."""
    return col(c).cast("date")


def null_if_after(c: Column | str, as_of: dt.date) -> Column:
    """NULL for a date after ``as_of``; there is no lower bound."""
    c = col(c)
    return F.when(c <= F.lit(as_of), c)


def day_before(c: Column | str) -> Column:
    return F.date_sub(col(c), 1)
