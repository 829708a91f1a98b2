"""Text helpers shared by the cleaning rules.

The source systems compare strings case-insensitively and ignore trailing
spaces.  Every key comparison, key grouping and label grouping in the
warehouse goes through :func:`match_key`, so the rule lives in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col(c))


def match_key(c: Column | str) -> Column:
    """The value two strings must share to compare equal: upper-cased, trailing spaces removed.

    NULL stays NULL, so NULL keys never match in an equi-join and form one group
    in a grouping.
    """
    return F.upper(F.rtrim(col(c)))


def code(c: Column | str) -> Column:
    """A raw code ready for decoding: spaces trimmed, upper-cased."""
    return F.upper(F.trim(col(c)))


def has_prefix_ci(c: Column | str, prefix: str) -> Column:
    """True when the value starts with ``prefix`` in any letter case."""
    return F.upper(F.substring(col(c), 1, len(prefix))) == prefix.upper()


def is_padded(c: Column | str) -> Column:
    """True for a non-NULL value with a leading or trailing U+0020 space."""
    c = col(c)
    return c.isNotNull() & (c != F.trim(c))
