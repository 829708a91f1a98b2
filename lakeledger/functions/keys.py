"""Conforming of business keys between the CRM and the ERP.

The product key of the CRM carries the category code in its first five
characters and the product number from the seventh on; the split is by
position, not by delimiter.  ERP customer keys carry prefixes and separators
that the CRM customer number does not have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions.text import col, has_prefix_ci

# Leading marker some ERP systems put on customer keys.
ERP_CUSTOMER_PREFIX = "NAS"
# Separator ERP location keys carry inside the customer number.
ERP_LOCATION_SEPARATOR = "-"
# Width of the category code at the head of a product key, and where the product number starts.
CATEGORY_CODE_WIDTH = 5
PRODUCT_NUMBER_START = 7


def strip_prefix(c: Column | str, prefix: str = ERP_CUSTOMER_PREFIX) -> Column:
    """Remove one leading ``prefix`` in any case; other values are unchanged."""
    c = col(c)
    return F.when(has_prefix_ci(c, prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separator(c: Column | str, separator: str = ERP_LOCATION_SEPARATOR) -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(col(c), F.lit(separator), F.lit(""))


def category_id(product_key: Column | str) -> Column:
    """Characters 1-5 of the product key with each hyphen made an underscore."""
    return F.translate(F.substring(col(product_key), 1, CATEGORY_CODE_WIDTH), "-", "_")


def product_number(product_key: Column | str) -> Column:
    """The product key from character 7 on; empty when the key is shorter."""
    return F.substr(col(product_key), F.lit(PRODUCT_NUMBER_START))


def demographics_customer_number(cid: Column | str) -> Column:
    """ERP demographics key in CRM customer number form."""
    return strip_prefix(cid)


def location_customer_number(cid: Column | str) -> Column:
    """ERP location key in CRM customer number form."""
    return strip_separator(cid)
