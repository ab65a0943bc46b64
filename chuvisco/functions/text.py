"""Text forms used in requests: coordinates and site-name lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column) -> Column:
    """Shortest plain decimal text of a double (-2.42 -> '-2.42', -48.0 -> '-48').

    The double goes to a decimal through its shortest text, which is printed
    without exponent; trailing zeros and a bare point are then removed.
    """
    digits = value.cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(digits, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def list_items(names: Column) -> Column:
    """Items of a comma-separated list with surrounding white space stripped."""
    return F.transform(F.split(names, ","), lambda item: F.regexp_replace(item, r"^\s+|\s+$", ""))
