"""Validating the fields of tab-separated raw records with column expressions.

Fields are trimmed with a character-set ``trim`` (a native scan inside generated code) and
checked with small anchored regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters trimmed from both ends of a field: every code point up to U+0020
# (space, tab, CR, LF and the other controls).
EDGE_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))
# A plain decimal number: optional minus, digits, optional fraction (484, -3, 484.0).
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def trim_control(c: Column) -> Column:
    """Trim leading and trailing characters up to U+0020."""
    return F.trim(c, F.lit(EDGE_CONTROL_CHARS))


def decoded(value: Column) -> Column:
    """The record bytes as text; validity is checked separately with ``utf8_ok``."""
    return value.cast("string")


def utf8_ok(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def is_plain_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def integer_part(c: Column) -> Column:
    """Integer part of a plain decimal number as BIGINT (null when it does not fit)."""
    return F.regexp_extract(c, r"^(-?[0-9]+)", 1).try_cast("bigint")


def is_flag(c: Column) -> Column:
    return F.coalesce(F.lower(c).isin("true", "false"), F.lit(False))


def flag_value(c: Column) -> Column:
    return F.lower(c) == F.lit("true")
