"""Jobs that only use what was on record at the time: features from earlier sales and a backtest."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.operators import model as M
from parcelval.operators.joins import enrich_sales
from parcelval.operators.known_sales import add_known_labels, distinct_sales
from parcelval.operators.split import trim_label
from parcelval.plans import tables
from parcelval.plans.model_jobs import feature_names, first_candidates, search_space, side_by_side, training_rows
from parcelval.session import cut_lineage, run_dir

BACKTEST_YEARS = [2016, 2017]


def sales_history(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every distinct sale with the labels known for its parcel and its zip code when it took place."""
    zips = snapshots.select("parcelid", "snapshot_year", "regionidzip")
    located = cut_lineage(enrich_sales(distinct_sales(sales), zips).drop("snapshot_year"))
    known = add_known_labels(add_known_labels(located, "parcelid", "parcel"), "regionidzip", "zip")
    return known.select("parcelid", "transactiondate", "logerror", "parcel_sales", "parcel_mean_logerror",
                        "zip_sales", "zip_mean_logerror")


def sales_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training features from earlier valuation errors that leak no label."""
    return sales_history(tables.sales(spark, folder), tables.snapshots(spark, folder))


SALES_HISTORY_SQL = """
WITH d AS (
  SELECT parcelid, transactiondate, logerror, min(recorded_at) AS seen FROM recorded_sales GROUP BY ALL),
s AS (
  SELECT d.*, p.regionidzip AS zip, row_number() OVER () AS id FROM d
  LEFT JOIN parcel_snapshots p ON p.parcelid = d.parcelid AND p.snapshot_year = year(d.transactiondate)),
k AS (SELECT * FROM s WHERE logerror IS NOT NULL),
own AS (
  SELECT s.id, count(k.id) AS n, avg(k.logerror) AS m FROM s
  LEFT JOIN k ON k.parcelid = s.parcelid AND k.id <> s.id AND k.seen < s.transactiondate GROUP BY s.id),
near AS (
  SELECT s.id, count(k.id) AS n, avg(k.logerror) AS m FROM s
  LEFT JOIN k ON k.zip = s.zip AND k.id <> s.id AND k.seen < s.transactiondate GROUP BY s.id)
SELECT s.parcelid, s.transactiondate, s.logerror, own.n AS parcel_sales, own.m AS parcel_mean_logerror,
       CASE WHEN s.zip IS NOT NULL THEN near.n END AS zip_sales, near.m AS zip_mean_logerror
FROM s JOIN own ON own.id = s.id JOIN near ON near.id = s.id
"""


def predict_final_quarter(sales: DataFrame, snapshots: DataFrame, params: M.GbtParams, year: int) -> DataFrame:
    """Predictions of the labelled sales of October to December ``year``.

    The model learns from sales that were both made and recorded before
    October, so no later label can change what it predicts.
    """
    october, january = datetime.date(year, 10, 1), datetime.date(year + 1, 1, 1)
    micros = int(datetime.datetime(year, 10, 1, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    sold = F.col("transactiondate")
    known = sales.where((sold < F.lit(october)) & (F.unix_micros("recorded_at") < micros))
    rows = trim_label(training_rows(known, snapshots)).persist()
    model = M.fit_full(rows, feature_names(rows), params)
    rows.unpersist()
    asked = sales.where((sold >= F.lit(october)) & (sold < F.lit(january)) & F.col("logerror").isNotNull())
    return model.transform(training_rows(asked, snapshots)).select("parcelid", "transactiondate", "logerror", "prediction")


def backtest_final_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's last three months, predicted with what was known before them; errors per month are stored too."""
    params = M.GbtParams.from_values(first_candidates(search_space(spark, folder)["gbt"]))
    sales, snapshots = tables.sales(spark, folder), tables.snapshots(spark, folder)
    out = run_dir(spark, "backtest_final_quarter")

    def predict(year: int) -> str:
        path = f"{out}/predictions_{year}"
        predict_final_quarter(sales, snapshots, params, year).write.mode("errorifexists").parquet(path)
        return path

    # The years don't depend on each other, and one fit alone leaves cores idle between its many short stages.
    predictions = spark.read.parquet(*side_by_side(predict, BACKTEST_YEARS, len(BACKTEST_YEARS)))
    error = F.abs(F.col("prediction") - F.col("logerror"))
    (predictions.groupBy(F.year("transactiondate").alias("year"), F.month("transactiondate").alias("month"))
     .agg(F.count("*").alias("sales"), F.avg(error).alias("mae")).write.mode("errorifexists").parquet(f"{out}/errors"))
    return predictions
