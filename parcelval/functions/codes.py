"""Closed code lists and numeric parsing of code text."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _span(lo: int, hi: int) -> list[int]:
    return list(range(lo, hi + 1))


# The closed code lists; a code's id is its 0-based position in the list.
FIXED_CODE_LISTS: dict[str, list[int]] = {
    "heatingorsystemtypeid": _span(1, 25),
    "propertylandusetypeid": [31, 46, 47, 246, 247, 248, 260, 261, 262, 263, 264, 265, 266, 267, 268, 269,
                              270, 271, 273, 274, 275, 276, 279, 290, 291],
    "storytypeid": _span(1, 35),
    "airconditioningtypeid": _span(1, 13),
    "architecturalstyletypeid": _span(1, 27),
    "typeconstructiontypeid": _span(1, 18),
    "buildingclasstypeid": _span(1, 5),
    "regionidcounty": [2061, 3101, 1286],
    "fips": [6111, 6037, 6059],
}

# A decimal number with an optional exponent, e.g. 6037, 60371066.461001, 6.0371066461e+13.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"


def fixed_code(c: Column, values: list[int]) -> Column:
    """Position of ``c`` in ``values``; null gives -1 and an unlisted value len(values)."""
    lookup = F.create_map(*chain.from_iterable((F.lit(float(v)), F.lit(i)) for i, v in enumerate(values)))
    return (F.when(c.isNull(), F.lit(-1))
            .otherwise(F.coalesce(F.try_element_at(lookup, c.cast("double")), F.lit(len(values))))
            .cast("int"))


def finite_number(c: Column) -> Column:
    """Number text as a double; null where the number is too large for one."""
    value = c.cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def decimal_number(c: Column) -> Column:
    """Text read as a double when it is a decimal number (exponent allowed), else null."""
    return F.when(c.rlike(DECIMAL_NUMBER), finite_number(c))


def digits_suffix(c: Column, start: int) -> Column:
    """Integer read from the ``start``-th character (1-based) on, when that rest is all digits."""
    rest = F.substring(c, start, 1 << 30)
    return F.when(rest.rlike(DIGITS), rest.try_cast("bigint"))
