"""Decoding of raw source codes into the warehouse's standard labels.

Each mapping is data, so a profile of raw values (see the quality checks) can
show what every raw value turns into.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions.text import code, col, trim_spaces

NOT_AVAILABLE = "n/a"

# CRM marital status codes and their labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes and their labels.  Whole words are not accepted here.
CRM_GENDER = {"F": "Female", "M": "Male"}

# CRM product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender: each label with the codes that mean it.
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}

# ERP country codes and the country names they stand for; other values pass through.
COUNTRY_CODES = {"Germany": ("DE",), "United States": ("US", "USA")}


def decode(c: Column | str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a trimmed, upper-cased code to its label; anything else, NULL included, gives ``default``."""
    return decode_synonyms(c, {label: (key,) for key, label in mapping.items()}, default)


def decode_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE
) -> Column:
    """Map any of several trimmed, upper-cased codes to one label; else ``default``."""
    normalized = code(c)
    out = None
    for label, codes in groups.items():
        cond = normalized.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS)


def crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER)


def product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE)


def erp_gender(c: Column | str) -> Column:
    return decode_synonyms(c, ERP_GENDER)


def country(c: Column | str) -> Column:
    """Standardize a country: known codes in any case become names, blank or NULL gives n/a.

    Any other value passes through with its outer spaces removed, its case and
    inner characters kept.
    """
    trimmed = trim_spaces(c)
    upper = F.upper(trimmed)
    out = None
    for name, codes in COUNTRY_CODES.items():
        cond = upper.isin(list(codes))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE)).otherwise(trimmed)


def prefer_source(primary: Column | str, fallback: Column | str) -> Column:
    """The primary label unless it is n/a; then the fallback; then n/a.  Never NULL."""
    na = F.lit(NOT_AVAILABLE)
    return F.coalesce(F.nullif(col(primary), na), col(fallback), na)
