"""Jobs that read, store, project and split the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.functions.dates import month_of, quarter_of_month, year_offset
from parcelval.functions.rounding import round_score
from parcelval.operators.columns import complete_rows, drop_feature_groups, narrow_floats, union_by_name
from parcelval.operators.split import holdout_split, trim_label
from parcelval.plans import tables
from parcelval.schema import PARCEL_SCHEMA
from parcelval.session import run_dir
from parcelval.sources.readers import read_sales_years, table_path
from parcelval.sources.store import overwrite_partitions, reload_partitioned, store_partitioned

# Months scored for every parcel, and the years of the two snapshots.
SCORING_MONTHS = [10, 11, 12]
SNAPSHOT_YEARS = [2016, 2017]


def read_property_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Both snapshots with the declared schema; NaN and infinities read as null."""
    return tables.snapshots(spark, folder)


PARCEL_SNAPSHOTS_SQL = "SELECT * FROM parcel_snapshots"


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of each transaction year, stamped with the snapshot year they belong to."""
    return read_sales_years(spark, table_path(folder, "recorded_sales"), SNAPSHOT_YEARS)


SALES_WITH_SNAPSHOT_YEAR_SQL = """
SELECT parcelid, logerror, transactiondate, recorded_at,
       CAST(year(transactiondate) AS INTEGER) AS snapshot_year
FROM recorded_sales
WHERE year(transactiondate) IN (2016, 2017)
"""


def store_and_reload_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshots partitioned by year, rewrite one year in place, read all back.

    Rewriting the 2017 partition with its own rows shows that an overwrite of
    one year leaves the other untouched and that writing again is idempotent.
    """
    snaps = tables.snapshots(spark, folder)
    path = run_dir(spark, "typed_snapshots")
    store_partitioned(snaps, path)
    overwrite_partitions(snaps.where(F.col("snapshot_year") == 2017), path)
    return reload_partitioned(spark, path, PARCEL_SCHEMA)


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The two yearly snapshots appended by column name, every row kept."""
    snaps = tables.snapshots(spark, folder)
    frames = [snaps.where(F.col("snapshot_year") == y) for y in SNAPSHOT_YEARS]
    return union_by_name(frames)


def complete_coordinate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude of every snapshot row where both are present."""
    return complete_rows(tables.snapshots(spark, folder), ["latitude", "longitude"])


COMPLETE_COORDINATE_ROWS_SQL = """
SELECT latitude, longitude FROM parcel_snapshots
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


def narrow_float_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every double column of the snapshots as a 32-bit float."""
    return narrow_floats(tables.snapshots(spark, folder))


def drop_feature_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshots without key, label and the three drop lists."""
    return drop_feature_groups(tables.snapshots(spark, folder))


def scoring_frame(snapshots: DataFrame, months: list[int]) -> DataFrame:
    """One row per snapshot row and month: parcelid, year offset, month, quarter, features."""
    features = [c for c in drop_feature_groups(snapshots).columns if c != "snapshot_year"]
    expanded = snapshots.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    return expanded.select(
        "parcelid",
        (F.col("snapshot_year") - F.lit(2016)).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        quarter_of_month(F.col("month")).alias("quarter"),
        *features,
    )


def build_scoring_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Three scoring rows per snapshot row, for October to December."""
    return scoring_frame(tables.snapshots(spark, folder), SCORING_MONTHS)


def trim_label_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose |logerror| is at most 0.4."""
    return trim_label(tables.sales(spark, folder))


TRIM_LABEL_OUTLIERS_SQL = "SELECT * FROM recorded_sales WHERE abs(logerror) <= 0.4"


def holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale once, with a seeded 10% 'valid' side decided by its values."""
    return holdout_split(tables.sales(spark, folder), 0.1, 42)


def sale_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with the date replaced by year offset, month and quarter."""
    s = tables.sales(spark, folder)
    return s.select("parcelid", "logerror", "recorded_at",
                    year_offset(F.col("transactiondate")).alias("year"),
                    month_of(F.col("transactiondate")).alias("month"),
                    quarter_of_month(month_of(F.col("transactiondate"))).alias("quarter"))


SALE_DATE_PARTS_SQL = """
SELECT parcelid, logerror, recorded_at,
       CAST(year(transactiondate) - 2016 AS INTEGER) AS year,
       CAST(month(transactiondate) AS INTEGER) AS month,
       CAST(quarter(transactiondate) AS INTEGER) AS quarter
FROM recorded_sales
"""


def round_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with their label rounded to four decimals as a stand-in score."""
    s = tables.sales(spark, folder)
    return s.select("parcelid", "transactiondate", round_score(F.col("logerror"), 4).alias("logerror_rounded"))


ROUND_PREDICTIONS_SQL = """
SELECT parcelid, transactiondate, round(logerror, 4) + 0.0 AS logerror_rounded FROM recorded_sales
"""

def _drop_groups_sql() -> str:
    from parcelval.schema import DROP_BAD, DROP_MISSING, DROP_UNUSEFUL, KEY_AND_LABEL, PARCEL_COLUMNS
    dropped = set(KEY_AND_LABEL + DROP_MISSING + DROP_UNUSEFUL + DROP_BAD)
    return ", ".join(c for c in PARCEL_COLUMNS if c not in dropped)


# The snapshot columns kept for learning, in stored order.
DROP_FEATURE_GROUPS_SQL = f"SELECT {_drop_groups_sql()} FROM parcel_snapshots"

BUILD_SCORING_FRAME_SQL = f"""
SELECT parcelid, CAST(snapshot_year - 2016 AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       CAST(4 AS INTEGER) AS quarter,
       {", ".join(c for c in _drop_groups_sql().split(", ") if c != "snapshot_year")}
FROM parcel_snapshots CROSS JOIN (VALUES (10), (11), (12)) AS m(month)
"""
