"""Text flags to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelval.functions.codes import finite_number

# Flag text that means "set"; matching is exact (case and blanks count).
SET_FLAG_VALUES = ["true", "Y"]

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def flag_number(c: Column) -> Column:
    """'true' and 'Y' give 1.0, plain decimal text its value, null stays null.

    Any other text gives null; use ``flag_is_valid`` to find and reject it.
    """
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c.isin(*SET_FLAG_VALUES), F.lit(1.0))
            .when(c.rlike(PLAIN_DECIMAL), finite_number(c)))


def flag_is_valid(c: Column) -> Column:
    """True for null, a set-flag value or a plain decimal number."""
    return c.isNull() | c.isin(*SET_FLAG_VALUES) | c.rlike(PLAIN_DECIMAL)


def any_text_indicator(c: Column) -> Column:
    """1.0 for any non-empty text, 0.0 for null or empty text."""
    return F.when(c.isNotNull() & (F.length(c) > 0), F.lit(1.0)).otherwise(F.lit(0.0))


def exact_value_indicator(c: Column, value: str) -> Column:
    """1.0 only where the text equals ``value`` exactly, else 0.0 (null included)."""
    return F.when(c == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
