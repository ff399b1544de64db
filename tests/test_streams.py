"""Micro-batches of streamed sales. The sales are made up for the tests."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from parcelval.plans import tables
from parcelval.schema import SALES_SCHEMA
from parcelval.streaming import sales_stream as ST

DAYS = 12


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """One file per day, each with a sale of its own and one that every file repeats."""
    folder = str(tmp_path_factory.mktemp("sales") / "landing")
    for day in range(1, DAYS + 1):
        arrived = dt.datetime(2016, 5, day, 12)
        sales = [{"parcelid": p, "logerror": 0.5, "transactiondate": dt.date(2016, 4, 30), "recorded_at": arrived} for p in (0, day)]
        spark.createDataFrame([tuple(s[f] for f in SALES_SCHEMA.names) for s in sales], SALES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_small_files_share_a_batch(spark, landing, tmp_path):
    counted = []
    for name, limit in (("together", {}), ("one_by_one", {"batch_bytes": 1})):
        table = str(tmp_path / name)
        ST.monthly_drift(spark, landing, table, f"{table}_progress", **limit)
        assert ST.drift_table(spark, table).collect() == [(2016, 4, DAYS + 1, DAYS + 1, 0.5, 0.5, DAYS + 1)]
        counted.append(spark.read.parquet(table).select("batch_id").distinct().count())
    assert counted == [1, DAYS]


def test_copies_count_once_in_any_batches(spark, landing, tmp_path):
    """A sale delivered in every file is one row with its first arrival, however its files are batched."""
    counted = []
    for name, limit in (("together", {}), ("one_by_one", {"batch_bytes": 1})):
        table = str(tmp_path / name)
        ST.ingest_sales(spark, landing, table, f"{table}_progress", **limit)
        rows = {r["parcelid"]: (r["first_recorded_at"].day, r["copies"]) for r in ST.sales_table(spark, table).collect()}
        assert rows == {0: (1, DAYS), **{day: (day, 1) for day in range(1, DAYS + 1)}}
        counted.append(spark.read.parquet(table).select("batch_id").distinct().count())
    assert counted == [1, DAYS]


def test_scored_batches_are_complete_and_resume(spark, landing, sf0001, tmp_path):
    """Every distinct sale is scored once, small files together, and running again adds nothing."""
    model = PipelineModel([SQLTransformer(statement="SELECT *, 0.25 + 0.01 * month AS prediction FROM __THIS__")])
    table = str(tmp_path / "scored")
    for _ in range(2):
        ST.score_sales(spark, landing, tables.snapshots(spark, sf0001), model, table, f"{table}_progress")
        rows = [(r["parcelid"], r["prediction"], round(r["abs_error"], 9)) for r in ST.scored_table(spark, table).orderBy("parcelid").collect()]
        assert rows == [(p, 0.29, 0.21) for p in range(DAYS + 1)]
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 1
