"""Parsing of landed text and float values into typed, null-for-missing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value marker used by the title files for years and runtime.
MISSING_MARKER = "\\N"

# Integer text: optional sign and digits, with spaces or tabs around it.
INTEGER_TEXT = r"^[ \t]*([+-]?[0-9]+)[ \t]*\z"


def is_integer_text(col: Column) -> Column:
    return col.rlike(INTEGER_TEXT)


def integer_or_null(col: Column) -> Column:
    """The integer of an integer text; null for null, the marker or any other text."""
    return F.when(is_integer_text(col), F.regexp_extract(col, INTEGER_TEXT, 1).try_cast("bigint"))


def is_unreadable(col: Column) -> Column:
    """True when a value is present (not null, not the marker) but not an integer text."""
    return col.isNotNull() & (col != F.lit(MISSING_MARKER)) & ~is_integer_text(col)


def present(col: Column) -> Column:
    """A double with NaN turned into null."""
    return F.when(~F.isnan(col), col)


def truncated(col: Column) -> Column:
    """A double truncated toward zero as bigint; null for null or NaN."""
    return present(col).try_cast("bigint")


def canonical_title_id(col: Column) -> Column:
    """'tt' plus the numeric id zero-padded to seven digits, never truncated; null stays null."""
    return F.when(col.isNotNull(), F.format_string("tt%07d", col))
