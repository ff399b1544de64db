"""Boosted-tree training, early stopping, scoring and persistence invariants."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from parcelval.plans import model_jobs as MJ
from parcelval.plans import tables
from tests.oracle import assert_same_rows, duckdb_result


def test_grid_order_last_varies_fastest():
    combos = MJ.grid({"b": ["1", "2"], "a": ["x", "y"], "c": ["p"]})
    assert combos == [{"a": "x", "b": "1", "c": "p"}, {"a": "x", "b": "2", "c": "p"},
                      {"a": "y", "b": "1", "c": "p"}, {"a": "y", "b": "2", "c": "p"}]


def test_training_rows_are_joined_once(spark, sf0001):
    """Whatever reads the stored rows again joins nothing, and they are the joined ones."""
    stored = MJ.stored_rows(spark, sf0001)
    joined = MJ.training_rows(tables.sales(spark, sf0001), tables.snapshots(spark, sf0001))
    assert "Join" in joined._jdf.queryExecution().toString() and "Join" not in stored._jdf.queryExecution().toString()
    assert stored.columns == joined.columns and stored.count() == joined.count() and stored.exceptAll(joined).isEmpty()


def _mae(rows, pred):
    return sum(abs(pred(r) - r["logerror"]) for r in rows) / len(rows)


def test_boosted_trees_beat_constants(spark, sf001):
    rows = MJ.train_boosted_trees(spark, sf001).collect()
    assert rows and all(math.isfinite(r["prediction"]) for r in rows)
    train, _ = MJ.split_rows(MJ.training_rows(tables.sales(spark, sf001), tables.snapshots(spark, sf001)))
    median = train.agg(F.median("logerror")).collect()[0][0]
    model_mae = _mae(rows, lambda r: r["prediction"])
    assert model_mae < _mae(rows, lambda r: 0.0)
    assert model_mae < _mae(rows, lambda r: median)


def test_categorical_learner_and_reload(spark, sf001, tmp_path):
    result, _, valid, out = MJ._train(spark, sf001, "gbt_categorical")
    scored = result.model.transform(valid).select("parcelid", "transactiondate", "logerror", "prediction")
    rows = scored.collect()
    assert all(math.isfinite(r["prediction"]) for r in rows)
    assert _mae(rows, lambda r: r["prediction"]) < _mae(rows, lambda r: 0.0)
    reloaded = PipelineModel.load(f"{out}/model").transform(valid).select(
        "parcelid", "transactiondate", "logerror", "prediction")
    assert scored.exceptAll(reloaded).count() == 0


def test_refit_scores_and_saved_model(spark, sf001):
    wide = MJ.refit_and_score_periods(spark, sf001)
    rows = wide.collect()
    snaps = tables.snapshots(spark, sf001)
    both = (snaps.groupBy("parcelid").agg(F.countDistinct("snapshot_year").alias("n"))
            .where(F.col("n") == 2).count())
    assert len(rows) == both
    assert all(r["201610"] == r["201611"] == r["201612"] for r in rows)
    saved = MJ.score_from_saved_model(spark, sf001)
    again = MJ.score_from_saved_model(spark, sf001)
    assert saved.exceptAll(again).count() == 0
    published = MJ.latest_model(spark, sf001)
    direct = MJ.score_snapshots(published, snaps, True)
    assert saved.exceptAll(direct).count() == 0
    each = MJ.score_periods_each_month(spark, sf001)
    assert each.select("ParcelId", "201610", "201710").exceptAll(saved.select("ParcelId", "201610", "201710")).count() == 0
    sales = tables.sales(spark, sf001).where(F.month("transactiondate") >= 10).where(F.col("logerror").isNotNull())
    preds = {r["ParcelId"]: r for r in rows}
    pairs = [(preds[s["parcelid"]][f"{s['transactiondate'].year}{s['transactiondate'].month}"], s["logerror"])
             for s in sales.collect() if s["parcelid"] in preds]
    assert sum(abs(p - y) for p, y in pairs) < sum(abs(y) for _, y in pairs)


def test_missing_model_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        MJ.score_from_saved_model(spark, str(tmp_path / "absent"))


def test_feature_importance_sums_to_one(spark, sf001):
    rows = MJ.feature_importance(spark, sf001).collect()
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert all(r["importance"] >= 0 for r in rows)
    assert {"year", "month", "quarter", "snapshot_year"} <= {r["feature"] for r in rows}


def test_target_encodings_match_sql(spark, sf001):
    assert_same_rows(MJ.target_encode_categories(spark, sf001), duckdb_result(sf001, MJ.TARGET_ENCODING_SQL))
