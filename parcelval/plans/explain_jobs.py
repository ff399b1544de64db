"""Why parcels get their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.operators.explain import explain_rows
from parcelval.operators.split import trim_label
from parcelval.plans import model_jobs, scoring, tables
from parcelval.plans.features import quarter_of_month
from parcelval.plans.ingest_jobs import scoring_frame


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every parcel's October score of a model refitted on all trimmed sales, split into what each feature adds."""
    snapshots, month = tables.snapshots(spark, folder), scoring.TARGET_MONTHS[0]
    sold = model_jobs.stored_rows(spark, folder)
    model, _ = model_jobs.refit_model(spark, folder, sold)
    rows = scoring_frame(snapshots, [month]).withColumns({
        "snapshot_year": (F.col("year") + F.lit(2016)).cast("int"), "month": F.lit(month),
        "quarter": quarter_of_month(F.lit(month))})
    return explain_rows(model, trim_label(sold), rows, ["parcelid", "snapshot_year"])
