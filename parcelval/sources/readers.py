"""Declared-schema readers for the parcel, sales, centre and search-space tables.

Each reader checks the stored schema against the declared one before reading:
a missing column or a column of another type is rejected instead of being
read with guessed types. Columns are bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelval.schema import (
    CENTRE_FIELDS,
    PARCEL_FIELDS,
    SALES_FIELDS,
    SEARCH_SPACE_FIELDS,
)


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    """Path of a one-file Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def check_schema(stored: T.StructType, fields: list[tuple[str, T.DataType]], what: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for name, declared in fields:
        if name not in by_name:
            problems.append(f"missing column {name}")
        elif not _same_type(by_name[name], declared):
            problems.append(f"{name} is {by_name[name].simpleString()}, expected {declared.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become SQL null; missing is always null downstream."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def read_declared(spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]], what: str) -> DataFrame:
    """Read ``path`` and project the declared columns by name, in declared order."""
    raw = spark.read.parquet(path)
    check_schema(raw.schema, fields, what)
    cols = []
    for name, declared in fields:
        c = F.col(name)
        if isinstance(declared, T.DoubleType):
            c = finite_or_null(c)
        cols.append(c.cast(declared).alias(name))
    return raw.select(*cols)


def read_parcel_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Both yearly snapshots, codes and flags as text, doubles with NaN as null."""
    return read_declared(spark, path, PARCEL_FIELDS, "parcel snapshots")


def normalise_year(year: int) -> int:
    """Two-digit years 0-99 mean 2000 + year."""
    return 2000 + year if 0 <= year <= 99 else year


def read_recorded_sales(spark: SparkSession, path: str) -> DataFrame:
    """Recorded sales with their declared types, every row kept."""
    return read_declared(spark, path, SALES_FIELDS, "recorded sales")


def read_sales_years(spark: SparkSession, path: str, years: list[int]) -> DataFrame:
    """Sales whose transaction date falls in one of ``years``, stamped with snapshot_year.

    One scan serves all years; the date range is pushed to the Parquet reader.
    """
    years = sorted({normalise_year(y) for y in years})
    sales = read_recorded_sales(spark, path)
    lo = F.make_date(F.lit(years[0]), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(years[-1] + 1), F.lit(1), F.lit(1))
    year = F.year("transactiondate")
    return (sales.where((F.col("transactiondate") >= lo) & (F.col("transactiondate") < hi))
            .where(year.isin(years))
            .withColumn("snapshot_year", year.cast("int")))


def read_area_centres(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CENTRE_FIELDS, "area centres")


def read_search_space(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SEARCH_SPACE_FIELDS, "search space")
