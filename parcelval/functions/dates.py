"""Calendar parts of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_YEAR = 2016


def year_offset(d: Column, base: int = BASE_YEAR) -> Column:
    return (F.year(d) - F.lit(base)).cast("int")


def month_of(d: Column) -> Column:
    return F.month(d).cast("int")


def quarter_of_month(m: Column) -> Column:
    """Calendar quarter 1-4 of a month number 1-12."""
    return (F.floor((m - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def period_of(d: Column) -> Column:
    """yyyymm as an integer."""
    return (F.year(d) * F.lit(100) + F.month(d)).cast("int")
