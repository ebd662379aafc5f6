"""Strict text-to-type conversions as Spark column expressions.

Each function returns NULL when the text does not have the expected shape, instead of
guessing, so that a caller can tell a missing value (NULL in) from a failed conversion
(text in, NULL out). They are plain built-in expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted by the feeds: day.month.year and ISO year-month-day.
DMY = ("^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}$", "dd.MM.yyyy")
ISO = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")

_INTEGER = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"


# White space removed around values: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip(c: Column) -> Column:
    """Remove surrounding white space (the characters of WHITE_SPACE)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def to_bigint(c: Column) -> Column:
    """Signed decimal digits (leading zeros allowed, white space around ignored) within 64 bits."""
    s = strip(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def to_money(c: Column) -> Column:
    """DECIMAL(18,2) with '.' as the decimal point, rounded half up; NULL on overflow or other text."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("decimal(18,2)"))


def to_date_strict(c: Column, layout: tuple[str, str]) -> Column:
    """A real calendar date in exactly the given layout, else NULL."""
    shape, pattern = layout
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))
