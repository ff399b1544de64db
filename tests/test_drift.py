"""Movement of assessed values between snapshots, and how sold parcels differ from all."""

import pytest

from parcelval.operators.shift import largest_gaps
from parcelval.plans import drift_jobs as D
from tests.oracle import assert_same_rows, duckdb_result


def test_drift_of_two_parcels(spark):
    """Two valued parcels, and ones without an earlier row, a value, a coordinate or anything to divide by."""
    rows = [(1, 2016, 1.0, 1.0, 100.0), (1, 2017, 1.0, 1.0, 110.0), (2, 2016, None, None, 300.0), (2, 2017, 2.0, 1.0, 300.0),
            (3, 2017, 1.0, 1.0, 50.0), (4, 2016, 1.0, 1.0, None), (4, 2017, 1.0, 1.0, 9.0), (5, 2016, 1.0, 1.0, 7.0), (5, 2017, None, 1.0, 7.0),
            (6, 2016, 90.0, 90.0, 0.0), (6, 2017, 90.0, 90.0, 5.0)]
    snapshots = spark.createDataFrame([(*r, r[4], None) for r in rows], "parcelid long, snapshot_year int, latitude double, longitude double, "
                                      + ", ".join(f"{c} double" for c in D.VALUE_MEASURES))
    centres = spark.createDataFrame([(7, 0.0, 0.0), (8, 99.0, 99.0)], "area_id long, latitude double, longitude double")
    got = {(r["area_id"], r["measure"]): tuple(r)[2:] for r in D.value_drift(snapshots, centres).collect()}
    assert set(got) == {(area, c) for area in (7, 8) for c in D.VALUE_MEASURES[:2]}
    assert got[7, "taxvaluedollarcnt"] == (2, 400.0, 410.0, 1.025, 1.05)
    assert got[8, "taxvaluedollarcnt"] == (1, 0.0, 5.0, None, None)


def test_drift_equals_sql(spark, sf001):
    assert_same_rows(D.area_value_drift(spark, sf001), duckdb_result(sf001, D.AREA_VALUE_DRIFT_SQL))


def test_gap_of_hand_worked_rows(spark):
    rows = [("g", 1.0, "a", True, None), ("g", 2.0, "B", False, 1.0), ("g", 3.0, None, True, None), ("g", 4.0, "a", True, None),
            ("h", 1.0, "é", True, None), ("h", 1.0, "z", True, None)]
    table = spark.createDataFrame(rows, "k string, x double, t string, m boolean, y double")
    got = {(r["k"], r["column_name"]): tuple(r)[2:] for r in largest_gaps(table, ["x", "t", "y"], "k", "m").collect()}
    assert got["g", "x"] == (4, 3, 4, 3, pytest.approx(1 / 6))
    assert got["g", "t"] == (4, 3, 3, 2, pytest.approx(1 / 3))
    assert got["g", "y"] == (4, 3, 1, 0, None)
    assert got["h", "x"][-1] == got["h", "t"][-1] == 0 and got["h", "y"] == (2, 2, 0, 0, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_population_shift_equals_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(D.training_population_shift(spark, path), duckdb_result(path, D.POPULATION_SHIFT_SQL))
