"""Parsing numbers out of text columns without failing the job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

_INTEGER_TYPES = {32: "int", 64: "bigint"}


def is_decimal_text(col: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(F.trim(col).rlike(DECIMAL_TEXT), F.lit(False))


def truncated_integer(col: Column, bits: int = 32) -> Column:
    """Decimal text truncated toward zero to an integer of the given width.

    Empty, non-numeric or out-of-range text gives NULL instead of an error.
    """
    text = F.trim(col)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(is_decimal_text(col), whole.try_cast(_INTEGER_TYPES[bits]))


def decimal_number(col: Column) -> Column:
    """Decimal text as a double; markers such as ``nc``, empty or other text give NULL."""
    return F.when(is_decimal_text(col), F.trim(col).try_cast("double"))
