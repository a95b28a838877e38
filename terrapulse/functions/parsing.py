"""Strict text-to-value parsing as Column expressions.

Feeds deliver every field as text. Spark's own casts are lenient (``"1d"``
casts to 1.0, ``"nan"`` to NaN, a bare ``2024`` to a date), so every parse here
guards the cast with a pattern. All of them return NULL on failure, never
raise, so one bad line cannot fail a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent notation with a decimal point; no NaN, infinity or comma.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Leading/trailing white space as Python's str.strip() sees it (Unicode aware).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Trim surrounding white space, tabs and Unicode spaces included."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def is_blank(c: Column) -> Column:
    """True when the text is NULL or only white space."""
    return c.isNull() | (strip_space(c) == F.lit(""))


def parse_decimal(text: Column, trim: bool = True) -> Column:
    """Text in plain or exponent notation to double; NULL when unparsable or infinite."""
    t = F.trim(text) if trim else text
    value = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def parse_integer(text: Column, trim: bool = True) -> Column:
    """Optional sign plus digits to int; NULL when unparsable or out of range."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd; NULL otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def parse_sheet_date(text: Column) -> Column:
    """Spreadsheet date text: yyyy-M-d, then d/M/yyyy, then M/yyyy (first of month).

    A bare year, an impossible date such as 31/02/2024, or anything else is NULL.
    """
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                 F.try_to_date(text, "yyyy-M-d"))
    dmy = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                 F.try_to_date(text, "d/M/yyyy"))
    my = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{4}$"),
                F.try_to_date(text, "M/yyyy"))
    return F.coalesce(iso, dmy, my)


def parse_comma_decimal(text: Column) -> Column:
    """Price text that may use a decimal comma ("58,30" is 58.3).

    Thousands separators ("1.234,56") leave two points and stay unparsable.
    """
    return parse_decimal(F.translate(text, ",", "."))


def null_sentinel(value: Column, sentinel: float = -9999.0) -> Column:
    """NULL when the parsed value equals the feed's missing-data sentinel."""
    return F.when(value != F.lit(sentinel), value)
