"""String helpers with the exact edge semantics the log formats need."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, not $: in Java regex $ also matches before a final line break.

# Spellings that mean "no value" in the action log: SQL null, empty, "null".
MISSING_SPELLINGS = ("", "null")


# Code points U+0000 to U+0020, what a Java-style trim strips from both ends, as a trim set.
_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_controls(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, CR, LF...)."""
    return F.trim(c, F.lit(_CONTROL_CHARS))


def is_missing(c: Column) -> Column:
    """True when the value is null, empty or the text ``null`` (case-sensitive)."""
    return c.isNull() | c.isin(*MISSING_SPELLINGS)


def is_present(c: Column) -> Column:
    """Negation of :func:`is_missing`; never null."""
    return ~is_missing(c)


def split_dropping_trailing(c: Column, sep: str) -> Column:
    """Split on a literal separator like Java's ``String.split``.

    Leading and inner empty fields are kept, trailing empty fields are
    dropped; a text made only of separators has no fields and the empty
    text has one empty field.
    """
    pat = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))  # no regex: trailing runs of one character
    else:
        stripped = F.regexp_replace(c, f"(?:{pat})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pat, -1))
    )


def parse_int32(c: Column) -> Column:
    """Optional sign and decimal digits within the signed 32-bit range, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def parse_int64(c: Column) -> Column:
    """Optional sign and decimal digits within the signed 64-bit range, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def parse_decimal_or_special(c: Column) -> Column:
    """A decimal number, or ``NaN`` / ``Infinity`` with an optional sign; else null."""
    return (
        F.when(c.rlike(r"^[+-]?NaN\z"), F.lit(float("nan")))
        .when(c.rlike(r"^\+?Infinity\z"), F.lit(float("inf")))
        .when(c == "-Infinity", F.lit(float("-inf")))
        .when(
            c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
            c.try_cast("double"),
        )
    )


def parse_finite_decimal(c: Column) -> Column:
    """Optional sign, digits, optional fraction and exponent, finite; else null."""
    d = F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)
