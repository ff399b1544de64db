"""Jobs that pair sales with the snapshot of their transaction year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.functions.codes import decimal_number
from parcelval.operators.joins import enrich_sales, match_sales
from parcelval.plans import features, tables
from parcelval.plans.encode_jobs import decimal_sql
from parcelval.schema import PARCEL_COLUMNS
from parcelval.session import run_dir

YEARS = [2016, 2017]


def enrich_sales_with_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its transaction year's snapshot attributes (null when unmatched)."""
    return enrich_sales(tables.sales(spark, folder), tables.snapshots(spark, folder))


_SNAPSHOT_SIDE = ", ".join(f"p.{c}" for c in PARCEL_COLUMNS if c != "parcelid")

ENRICHED_SALES_SQL = f"""
SELECT s.parcelid, s.logerror, s.transactiondate, s.recorded_at, {_SNAPSHOT_SIDE}
FROM recorded_sales s
LEFT JOIN parcel_snapshots p ON p.parcelid = s.parcelid AND p.snapshot_year = year(s.transactiondate)
"""


def match_sales_to_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Only the sales whose parcel is in their transaction year's snapshot."""
    return match_sales(tables.sales(spark, folder), tables.snapshots(spark, folder))


MATCHED_SALES_SQL = f"""
SELECT s.parcelid, s.logerror, s.transactiondate, s.recorded_at, {_SNAPSHOT_SIDE}
FROM recorded_sales s
JOIN parcel_snapshots p ON p.parcelid = s.parcelid AND p.snapshot_year = year(s.transactiondate)
"""


def training_table(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sales with their snapshot attributes and the sale date replaced by its parts."""
    return enrich_sales(sales, snapshots).transform(features.with_date_parts)


def preview_order() -> list:
    return [F.col("parcelid").asc(), F.col("transactiondate").asc(), F.col("recorded_at").asc(),
            F.col("logerror").asc_nulls_last()]


def preview_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten enriched sales in key order, saved beside the stored training table."""
    enriched = enrich_sales(tables.sales(spark, folder), tables.snapshots(spark, folder))
    preview = (enriched.orderBy(*preview_order()).limit(10)
               .select("parcelid", "transactiondate", "recorded_at", "logerror", "taxvaluedollarcnt"))
    out = run_dir(spark, "training_table")
    enriched.transform(features.with_date_parts).write.mode("errorifexists").parquet(f"{out}/table")
    preview.write.mode("errorifexists").parquet(f"{out}/example")
    return spark.read.parquet(f"{out}/example").orderBy(*preview_order())


PREVIEW_SQL = f"""
SELECT parcelid, transactiondate, recorded_at, logerror, taxvaluedollarcnt FROM ({ENRICHED_SALES_SQL})
ORDER BY parcelid, transactiondate, recorded_at, logerror NULLS LAST LIMIT 10
"""


def reconcile_counts(snapshots: DataFrame, sales: DataFrame, years: list[int]) -> DataFrame:
    """Row counts per year of snapshots, sales and their inner join, and of the appended join.

    ``preserved`` says whether the join kept every sale of the year and
    whether appending kept every matched row. All counts are aggregations;
    the report itself is a handful of rows.
    """
    spark = snapshots.sparkSession
    year_frame = spark.createDataFrame([(y,) for y in years], "y int")
    snap_counts = snapshots.groupBy(F.col("snapshot_year").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    sale_counts = sales.groupBy(F.year("transactiondate").cast("int").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    matched_all = match_sales(sales, snapshots)
    matched_counts = matched_all.groupBy(F.col("snapshot_year").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    appended = matched_all.where(F.col("snapshot_year") == years[0])
    for y in years[1:]:
        appended = appended.unionByName(matched_all.where(F.col("snapshot_year") == y))
    appended_count = appended.agg(F.count(F.lit(1)).alias("n"))

    def per_year(counts: DataFrame, prefix: str) -> DataFrame:
        return (year_frame.join(counts, "y", "left")
                .select(F.concat(F.lit(prefix), F.col("y").cast("string")).alias("name"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"), F.col("y")))

    snaps = per_year(snap_counts, "snapshot_").select("name", "rows", F.lit(None).cast("boolean").alias("preserved"))
    sold = per_year(sale_counts, "sales_")
    matched = per_year(matched_counts, "matched_")
    matched_report = (matched.alias("m").join(sold.alias("s"), "y")
                      .select("m.name", "m.rows", (F.col("m.rows") == F.col("s.rows")).alias("preserved")))
    sold_report = sold.select("name", "rows", F.lit(None).cast("boolean").alias("preserved"))
    total_matched = matched.agg(F.sum("rows").alias("total")).withColumn("_k", F.lit(1))
    appended_report = appended_count.withColumn("_k", F.lit(1)).join(total_matched, "_k").select(
        F.lit("appended").alias("name"), F.col("n").cast("bigint").alias("rows"),
        (F.col("n") == F.col("total")).alias("preserved"))
    return snaps.unionByName(sold_report).unionByName(matched_report).unionByName(appended_report)


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of snapshots, sales, matched sales per year and their union, with preservation checks."""
    return reconcile_counts(tables.snapshots(spark, folder), tables.sales(spark, folder), YEARS)


RECONCILE_SQL = f"""
WITH m AS ({MATCHED_SALES_SQL}),
sc AS (SELECT y, (SELECT count(*) FROM parcel_snapshots WHERE snapshot_year = y) AS n FROM (VALUES (2016), (2017)) t(y)),
sa AS (SELECT y, (SELECT count(*) FROM recorded_sales WHERE year(transactiondate) = y) AS n FROM (VALUES (2016), (2017)) t(y)),
ma AS (SELECT y, (SELECT count(*) FROM m WHERE snapshot_year = y) AS n FROM (VALUES (2016), (2017)) t(y))
SELECT 'snapshot_' || y AS name, n AS rows, CAST(NULL AS BOOLEAN) AS preserved FROM sc
UNION ALL SELECT 'sales_' || y, n, CAST(NULL AS BOOLEAN) FROM sa
UNION ALL SELECT 'matched_' || ma.y, ma.n, ma.n = sa.n FROM ma JOIN sa USING (y)
UNION ALL SELECT 'appended', (SELECT count(*) FROM m), true
"""


def census_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "censustractandblock": F.coalesce(decimal_number(F.col("censustractandblock")), F.lit(-1.0)),
        "rawcensustractandblock": F.coalesce(decimal_number(F.col("rawcensustractandblock")), F.lit(-1.0)),
    })


def column_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Matched sales whose two census code columns differ once missing is set to -1."""
    matched = match_sales(tables.sales(spark, folder), tables.snapshots(spark, folder))
    return (census_numbers(matched)
            .where(F.col("censustractandblock") != F.col("rawcensustractandblock"))
            .select("parcelid", "transactiondate", "logerror", "censustractandblock", "rawcensustractandblock"))


COLUMN_MISMATCH_SQL = f"""
SELECT parcelid, transactiondate, logerror, a AS censustractandblock, b AS rawcensustractandblock FROM (
  SELECT parcelid, transactiondate, logerror,
         coalesce({decimal_sql("censustractandblock")}, -1.0) AS a,
         coalesce({decimal_sql("rawcensustractandblock")}, -1.0) AS b
  FROM ({MATCHED_SALES_SQL}))
WHERE a <> b
"""


def smallest_positive_value(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest positive census code among matched sales (null when none)."""
    matched = match_sales(tables.sales(spark, folder), tables.snapshots(spark, folder))
    code = decimal_number(F.col("censustractandblock"))
    return matched.agg(F.min(F.when(code > 0, code)).alias("min_positive"))


SMALLEST_POSITIVE_SQL = f"""
SELECT min(CASE WHEN v > 0 THEN v END) AS min_positive
FROM (SELECT {decimal_sql("censustractandblock")} AS v FROM ({MATCHED_SALES_SQL}))
"""
