"""Coercion of typed-in text to declared column types.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and fraction, such as -12, 899.5, 5. or .5.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text counts as NULL; text of only spaces is kept as a value."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, after trimming spaces, reads as a decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def whole_number(c: Column | str) -> Column:
    """Read text as a whole number, rounding half away from zero.

    The rounding looks only at the first fraction digit, so it is exact for
    any number of fraction digits (no double rounding through a fixed scale).
    Text that does not read as a decimal number, or whose value does not fit
    a 64-bit integer, gives NULL.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    first_fraction = F.regexp_extract(t, r"\.([0-9])", 1)
    magnitude = F.when(whole == "", F.lit("0")).otherwise(whole).try_cast("decimal(38,0)")
    rounded = F.try_add(magnitude, F.when(first_fraction >= F.lit("5"), F.lit(1)).otherwise(F.lit(0)))
    signed = F.when(t.startswith("-"), -rounded).otherwise(rounded)
    return F.when(t.rlike(DECIMAL_TEXT), signed.try_cast("bigint"))


def over_length(c: Column | str, limit: int) -> Column:
    """True when a non-NULL text is longer than ``limit`` characters."""
    return F.coalesce(F.length(_col(c)) > F.lit(limit), F.lit(False))


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The name of the first rule whose condition holds, else NULL.

    Conditions that evaluate to NULL count as not broken.
    """
    return F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in rules], F.lit(None).cast("string"))
