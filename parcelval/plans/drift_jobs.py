"""How assessed values moved between the snapshots, and how sold parcels differ from all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.operators.columns import drop_feature_groups
from parcelval.operators.shift import largest_gaps
from parcelval.operators.spatial import assign_nearest_centre
from parcelval.operators.split import trim_label
from parcelval.plans import tables
from parcelval.plans.spatial_jobs import AREA_REGION_SQL
from parcelval.schema import DROP_BAD, DROP_MISSING, DROP_UNUSEFUL, PARCEL_ATTRIBUTES

VALUE_MEASURES = ["taxvaluedollarcnt", "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"]


def value_drift(snapshots: DataFrame, centres: DataFrame, earlier: int = 2016, later: int = 2017) -> DataFrame:
    """Sums and ratios of assessed values per area and measure, over parcels valued in both years.

    A parcel's area is that of its later row; without coordinates there it is
    left out. Each parcel appears once per year, so the years are paired by one
    aggregation instead of a join.
    """
    def value(year: int, column: str) -> F.Column:
        return F.max(F.when(F.col("snapshot_year") == year, F.col(column)))

    columns = ["latitude", "longitude", *VALUE_MEASURES]
    paired = snapshots.where(F.col("snapshot_year").isin(earlier, later)).groupBy("parcelid").agg(
        *[value(later, c).alias(c) for c in columns], *[value(earlier, c).alias(f"_{c}") for c in VALUE_MEASURES])
    located = assign_nearest_centre(paired.where("latitude IS NOT NULL AND longitude IS NOT NULL"), centres)
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"_{c}").alias("old"), F.col(c).alias("new"))
                                   for c in VALUE_MEASURES]))
    rows = located.select("area_id", measures.alias("m")).select("area_id", "m.*").where("old IS NOT NULL AND new IS NOT NULL")
    ratio = F.try_divide("new", "old")
    return rows.groupBy("area_id", "measure").agg(
        F.count("*").alias("parcels"), F.sum("old").alias(f"value_{earlier}"), F.sum("new").alias(f"value_{later}"),
        F.try_divide(F.sum("new"), F.sum("old")).alias("value_ratio"), F.median(ratio).alias("median_ratio"))


def area_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, how assessed total, structure and land values moved between the snapshots."""
    return value_drift(tables.snapshots(spark, folder), tables.centres(spark, folder))


AREA_VALUE_DRIFT_SQL = f"""
WITH a AS ({AREA_REGION_SQL}),
m AS ({" UNION ALL ".join(f'''
  SELECT a.area_id, '{c}' AS measure, o.{c} AS old, n.{c} AS new FROM parcel_snapshots o
  JOIN parcel_snapshots n ON n.parcelid = o.parcelid AND o.snapshot_year = 2016 AND n.snapshot_year = 2017
  JOIN a ON a.parcelid = n.parcelid AND a.snapshot_year = 2017''' for c in VALUE_MEASURES)})
SELECT area_id, measure, count(*) AS parcels, sum(old) AS value_2016, sum(new) AS value_2017,
       sum(new) / nullif(sum(old), 0) AS value_ratio, median(new / nullif(old, 0)) AS median_ratio
FROM m WHERE area_id IS NOT NULL AND old IS NOT NULL AND new IS NOT NULL GROUP BY area_id, measure
"""


def population_shift(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """How far sold parcels, from which models learn, are distributed like all parcels, per year and feature."""
    sold = trim_label(sales).select("parcelid", F.year("transactiondate").alias("snapshot_year"), F.lit(True).alias("_sold")).distinct()
    rows = snapshots.join(sold, ["parcelid", "snapshot_year"], "left").withColumn("_sold", F.col("_sold").isNotNull())
    columns = [c for c in drop_feature_groups(snapshots).columns if c != "snapshot_year"]
    return largest_gaps(rows, columns, "snapshot_year", "_sold").select(
        "snapshot_year", "column_name", F.col("rows").alias("parcels"), F.col("marked").alias("sold"),
        F.col("rows_filled").alias("parcels_filled"), F.col("marked_filled").alias("sold_filled"), "largest_gap")


def training_population_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Where a model trained on sold parcels extrapolates: each feature's gap between sold and all parcels."""
    return population_shift(tables.snapshots(spark, folder), tables.sales(spark, folder))


_SHIFT_COLUMNS = [c for c in PARCEL_ATTRIBUTES if c not in {*DROP_MISSING, *DROP_UNUSEFUL, *DROP_BAD}]

POPULATION_SHIFT_SQL = f"""
WITH r AS (
  SELECT p.*, EXISTS (SELECT 1 FROM recorded_sales s WHERE s.parcelid = p.parcelid
                      AND year(s.transactiondate) = p.snapshot_year AND abs(s.logerror) <= 0.4) AS is_sold
  FROM parcel_snapshots p)
{" UNION ALL ".join(f'''
SELECT snapshot_year, '{c}' AS column_name, any_value(parcels) AS parcels, any_value(sold) AS sold,
       any_value(parcels_filled) AS parcels_filled, any_value(sold_filled) AS sold_filled,
       max(abs(n / parcels_filled - m / nullif(sold_filled, 0))) AS largest_gap
FROM (SELECT snapshot_year, count(*) OVER y AS parcels, count(*) FILTER (is_sold) OVER y AS sold,
             count({c}) OVER y AS parcels_filled, count({c}) FILTER (is_sold) OVER y AS sold_filled,
             CASE WHEN {c} IS NOT NULL THEN count({c}) OVER v END AS n, count({c}) FILTER (is_sold) OVER v AS m
      FROM r WINDOW y AS (PARTITION BY snapshot_year), v AS (PARTITION BY snapshot_year ORDER BY {c}))
GROUP BY snapshot_year''' for c in _SHIFT_COLUMNS)}
"""
