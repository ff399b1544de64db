"""Features from earlier sales and the backtest: equal to plain versions, and blind to later labels."""

import datetime
import math
import random
import threading

from pyspark.sql import functions as F
from parcelval.plans import history_jobs as H
from parcelval.plans import tables
from tests.oracle import assert_same_rows, duckdb_result

SALES = "parcelid long, logerror double, transactiondate date, recorded_at timestamp"


def _sales(seed=4, n=400):
    """Made-up sales of few parcels: repeated deliveries, null labels and records older than the sale."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        sold = datetime.date(2016, 1, 1) + datetime.timedelta(rng.randrange(700))
        seen = datetime.datetime.combine(sold, datetime.time(rng.choice([0, 12]))) + datetime.timedelta(rng.randrange(-3, 200))
        rows.append((rng.randrange(40), None if rng.random() < 0.1 else rng.uniform(-1, 1), sold, seen))
    return rows + [(p, e, d, t + datetime.timedelta(5)) for p, e, d, t in rows[:50]]


def _snapshots(spark):
    rows = [(i, y, None if i % 9 == 0 else float(i % 3 + (y == 2017))) for i in range(35) for y in (2016, 2017)]
    return spark.createDataFrame(rows, "parcelid long, snapshot_year int, regionidzip double")


def test_history_equals_brute_force(spark):
    rows = _sales()
    zips = {(r["parcelid"], r["snapshot_year"]): r["regionidzip"] for r in _snapshots(spark).collect()}
    first = {}
    for p, e, d, t in rows:
        first[p, d, e] = min(t, first.get((p, d, e), t))
    got = H.sales_history(spark.createDataFrame(rows, SALES), _snapshots(spark)).collect()
    assert len(got) == len(first)
    for r in got:
        me = (r["parcelid"], r["transactiondate"], r["logerror"])
        day = datetime.datetime.combine(me[1], datetime.time())
        known = [s for s, t in first.items() if s != me and s[2] is not None and t < day]
        code = zips.get((me[0], me[1].year))
        near = [s[2] for s in known if zips.get((s[0], s[1].year)) == code] if code is not None else None
        own = [s[2] for s in known if s[0] == me[0]]
        for labels, n, mean in ((own, r["parcel_sales"], r["parcel_mean_logerror"]), (near, r["zip_sales"], r["zip_mean_logerror"])):
            assert n == (None if labels is None else len(labels))
            assert mean is None if not labels else math.isclose(mean, sum(labels) / len(labels), abs_tol=1e-12)


def test_own_label_leaves_own_features_alone(spark):
    """The label of a sale that was recorded before its own date is changed."""
    rows = _sales()
    i = next(i for i, (_, e, d, t) in enumerate(rows) if e is not None and t.date() < d and i >= 50)
    p, _, d, t = rows[i]
    columns = ["parcel_sales", "parcel_mean_logerror", "zip_sales", "zip_mean_logerror"]
    found = set()
    for label in (0.1, 0.7):
        changed = [*rows[:i], (p, label, d, t), *rows[i + 1:]]
        history = H.sales_history(spark.createDataFrame(changed, SALES), _snapshots(spark))
        found.add(tuple(history.where((F.col("parcelid") == p) & (F.col("transactiondate") == F.lit(d)) & (F.col("logerror") == label))
                        .select(*columns).first()))
    assert len(found) == 1


def test_history_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(H.sales_history_features(spark, folder), duckdb_result(folder, H.SALES_HISTORY_SQL))


def test_backtest_covers_every_labelled_sale(spark, sf001):
    got = H.backtest_final_quarter(spark, sf001)
    want = tables.sales(spark, sf001).where("logerror IS NOT NULL AND month(transactiondate) >= 10")
    key = ["parcelid", "transactiondate", "logerror"]
    assert got.count() == want.count() and got.select(key).exceptAll(want.select(key)).isEmpty()
    assert all(math.isfinite(r["prediction"]) and abs(r["prediction"]) < 0.5 for r in got.collect())


def test_backtest_fits_its_years_side_by_side(spark, sf0001, monkeypatch):
    """Each year waits for the other one to have started."""
    started = threading.Barrier(len(H.BACKTEST_YEARS), timeout=60)

    def predict(sales, snapshots, params, year):
        started.wait()
        return spark.createDataFrame([(year, datetime.date(year, 10, 1), 0.5, 0.25)],
                                     "parcelid long, transactiondate date, logerror double, prediction double")

    monkeypatch.setattr(H, "predict_final_quarter", predict)
    assert sorted(r["parcelid"] for r in H.backtest_final_quarter(spark, sf0001).collect()) == H.BACKTEST_YEARS
