"""Strict text parsing as column expressions.

Java regular expressions let ``$`` match before a trailing line break, so every pattern here is
anchored with ``\\A`` and ``\\z``: a carriage return at the end of a field makes it malformed.
Casts are ``try_cast`` so that a malformed value yields null instead of failing the stage under
ANSI mode; callers decide whether a null is an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits, nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"
# Optional minus sign, then ASCII digits.
SIGNED_DIGITS_PATTERN = r"\A-?[0-9]+\z"
# Optional sign, digits with an optional point (or a point and digits), optional exponent.
# The grammar is unambiguous and every quantifier possessive, so a failing match never
# backtracks (a line of many numbers could otherwise take exponential time).
NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DECIMAL_PATTERN = r"\A" + NUMBER + r"\z"

_POS_INF = float("inf")


def tab_fields(line: Column | str) -> Column:
    """Split a line on tabs, keeping empty fields (also trailing ones)."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def is_digits(c: Column) -> Column:
    return c.rlike(DIGITS_PATTERN)


def is_int64_digits(c: Column) -> Column:
    """ASCII digits whose value fits a signed 64-bit integer."""
    return F.coalesce(c.rlike(DIGITS_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_signed_int64(c: Column) -> Column:
    """An optional minus sign and ASCII digits within 64 bits."""
    return F.coalesce(
        c.rlike(SIGNED_DIGITS_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False)
    )


def is_decimal(c: Column) -> Column:
    """A finite decimal number: the pattern above and a finite double value."""
    v = c.try_cast("double")
    return F.coalesce(
        c.rlike(DECIMAL_PATTERN) & v.isNotNull() & (F.abs(v) != F.lit(_POS_INF)), F.lit(False)
    )


def decimal_or_null(c: Column) -> Column:
    """The double value of a finite decimal field, else null."""
    return F.when(is_decimal(c), c.try_cast("double"))


def unquote(c: Column) -> Column:
    """Drop double quotes that wholly enclose a field; other quotes stay."""
    return F.when(
        (F.length(c) >= 2) & c.startswith('"') & c.endswith('"'),
        c.substr(F.lit(2), F.length(c) - 2),
    ).otherwise(c)


def empty_as_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def cleaned(c: Column | str) -> Column:
    """A text without outer spaces and with ASCII letters in lower case; null if nothing is left."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.trim(c), letters, letters.lower()), F.lit(""))
