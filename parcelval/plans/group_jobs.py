"""Jobs over peer groups and periods: group sizes, deviations, error summaries, medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.operators.groups import group_count, group_deviation
from parcelval.operators.joins import match_sales
from parcelval.operators.medians import group_median, period_medians
from parcelval.plans import features, tables
from parcelval.plans.join_jobs import MATCHED_SALES_SQL

KEY = ["parcelid", "snapshot_year"]


def zip_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing each parcel's zip code within its snapshot."""
    snaps = tables.snapshots(spark, folder).select(*KEY, "regionidzip")
    return group_count(snaps, "regionidzip", within=["snapshot_year"]).select(*KEY, "regionidzip_groupcnt")


ZIP_GROUP_COUNTS_SQL = """
SELECT parcelid, snapshot_year,
       CASE WHEN regionidzip IS NOT NULL THEN count(*) OVER (PARTITION BY snapshot_year, regionidzip) END
         AS regionidzip_groupcnt
FROM parcel_snapshots
"""


def zip_group_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel's measures minus their zip-code mean in the snapshot, and that as a fraction."""
    snaps = features.with_ratios(tables.snapshots(spark, folder))
    out = group_deviation(snaps, "regionidzip", features.ZIP_MEASURES, within=["snapshot_year"])
    cols = [f"regionidzip_{m}_{kind}" for m in features.ZIP_MEASURES for kind in ("diff", "percent")]
    return out.select(*KEY, *cols)


def _deviation_sql() -> str:
    ms = features.ZIP_MEASURES
    means = ", ".join(f"avg({m}) AS {m}" for m in ms)
    outs = ", ".join(f"b.{m} - g.{m} AS regionidzip_{m}_diff, (b.{m} - g.{m}) / nullif(g.{m}, 0) AS regionidzip_{m}_percent"
                     for m in ms)
    return f"""
WITH b AS (SELECT *, taxamount / nullif(calculatedfinishedsquarefeet, 0) AS property_tax_per_sqft FROM parcel_snapshots),
g AS (SELECT snapshot_year, regionidzip, {means} FROM b WHERE regionidzip IS NOT NULL GROUP BY ALL)
SELECT b.parcelid, b.snapshot_year, {outs}
FROM b LEFT JOIN g ON g.snapshot_year = b.snapshot_year AND g.regionidzip = b.regionidzip
"""


ZIP_GROUP_DEVIATION_SQL = _deviation_sql()


def label_summary(df: DataFrame, keys: list[str], label: str = "logerror", with_median: bool = True) -> DataFrame:
    """Per group: rows, labelled rows, mean and mean absolute label, and the exact median."""
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.col(label)).alias("labelled"),
        F.avg(F.col(label)).alias("mean_logerror"),
        F.avg(F.abs(F.col(label))).alias("mean_abs_logerror"),
    )
    if not with_median:
        return stats
    medians = group_median(df, keys, label, out="median_logerror")
    return stats.join(medians, on=keys, how="left")


def zip_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valuation error of matched sales per snapshot year and zip code."""
    matched = match_sales(tables.sales(spark, folder), tables.snapshots(spark, folder))
    rows = matched.where(F.col("regionidzip").isNotNull()).select("snapshot_year", "regionidzip", "logerror")
    out = label_summary(rows, ["snapshot_year", "regionidzip"])
    return out.select("snapshot_year", "regionidzip", "sales", "labelled", "mean_logerror", "mean_abs_logerror",
                      "median_logerror")


ZIP_ERROR_SUMMARY_SQL = f"""
SELECT snapshot_year, regionidzip, count(*) AS sales, count(logerror) AS labelled,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror, median(logerror) AS median_logerror
FROM ({MATCHED_SALES_SQL}) WHERE regionidzip IS NOT NULL GROUP BY snapshot_year, regionidzip
"""


def period_label_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the exact median label of its year, calendar month and quarter."""
    s = tables.sales(spark, folder)
    return period_medians(s, "transactiondate", "logerror", exact=True).select(
        "parcelid", "logerror", "recorded_at", "year_median", "month_median", "quarter_median")


PERIOD_MEDIANS_SQL = """
WITH y AS (SELECT year(transactiondate) AS k, median(logerror) AS m FROM recorded_sales GROUP BY 1),
mo AS (SELECT month(transactiondate) AS k, median(logerror) AS m FROM recorded_sales GROUP BY 1),
q AS (SELECT quarter(transactiondate) AS k, median(logerror) AS m FROM recorded_sales GROUP BY 1)
SELECT s.parcelid, s.logerror, s.recorded_at, y.m AS year_median, mo.m AS month_median, q.m AS quarter_median
FROM recorded_sales s
LEFT JOIN y ON y.k = year(s.transactiondate)
LEFT JOIN mo ON mo.k = month(s.transactiondate)
LEFT JOIN q ON q.k = quarter(s.transactiondate)
"""


def approx_period_label_medians(spark: SparkSession, folder: str) -> DataFrame:
    """As the exact period medians, from mergeable quantile sketches."""
    s = tables.sales(spark, folder)
    return period_medians(s, "transactiondate", "logerror", exact=False, accuracy=20000).select(
        "parcelid", "logerror", "recorded_at", "year_median", "month_median", "quarter_median")


def approx_zip_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and approximate median assessed value per snapshot year and zip code."""
    snaps = tables.snapshots(spark, folder).where(F.col("regionidzip").isNotNull())
    keys = ["snapshot_year", "regionidzip"]
    return snaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col("taxvaluedollarcnt"), 0.5, 10000).cast("double").alias("approx_median_value"))


ZIP_ROWS_SQL = """
SELECT snapshot_year, regionidzip, count(*) AS rows FROM parcel_snapshots
WHERE regionidzip IS NOT NULL GROUP BY ALL
"""


def exact_zip_medians(snapshots: DataFrame) -> DataFrame:
    """Exact counterpart of the approximate zip medians."""
    snaps = snapshots.where(F.col("regionidzip").isNotNull())
    return group_median(snaps, ["snapshot_year", "regionidzip"], "taxvaluedollarcnt", out="median_value")


