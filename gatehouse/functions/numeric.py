"""Strict number parsing: text that is not a plain numeral becomes NULL.

Formatted amounts such as ``1,204.50``, ``$425.00`` or ``n/a`` are rejected
rather than guessed at. Casts go through ``try_cast`` so that ANSI mode never
fails a job on a bad value, and through decimal so fractions round half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.text import col_

# Optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal or exponent notation, as accepted for coordinates.
FLOAT_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def try_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    text = F.trim(col_(c))
    return F.when(text.rlike(DECIMAL_NUMERAL),
                  text.try_cast(f"decimal({precision},{scale})"))


def try_whole_number(c: Column | str) -> Column:
    """bigint of a decimal numeral, fraction rounded half away from zero."""
    text = F.trim(col_(c))
    return F.when(text.rlike(DECIMAL_NUMERAL),
                  text.try_cast("decimal(38,0)").try_cast("bigint"))


def try_double(c: Column | str) -> Column:
    text = F.trim(col_(c))
    return F.when(text.rlike(FLOAT_NUMERAL), text.try_cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; 0 when the denominator is 0;
    NULL when either side is NULL."""
    return (F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
             .when(denominator == 0, F.lit(0.0))
             .otherwise(numerator.cast("double") / denominator.cast("double")))


def mean_as_double(total: Column, count: Column) -> Column:
    """Mean from an exact decimal sum and a count, as double (NULL if none)."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
