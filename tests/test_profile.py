"""Profiling jobs: SQL checks, pairwise correlation and distinct-count bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from parcelval.operators.columns import one_hot, one_hot_levels


def test_one_hot_takes_any_number_of_levels(spark):
    levels = one_hot_levels(spark.range(1_200).selectExpr("CAST(id AS DOUBLE) AS code"), ["code"])
    assert levels == {"code": [float(i) for i in range(1_200)]}
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "code double")
    encoded, names = one_hot(df, one_hot_levels(df, ["code"]))
    assert names == ["code_1", "code_2", "code_nan"]
    assert sorted(tuple(r) for r in encoded.collect()) == [(0.0, 0.0, 1.0), (0.0, 1.0, 0.0), (1.0, 0.0, 0.0)]


def test_unsold_parcels_leave_before_the_join(spark):
    from parcelval.operators.joins import match_sales, maybe_sold
    snapshots = spark.range(2000).selectExpr("id AS parcelid", "2016 AS snapshot_year", "id * 2.0 AS area")
    sales = spark.createDataFrame([(5, "2016-03-01"), (5, "2016-04-01"), (1999, "2016-12-31"), (7, "2017-01-01"), (None, "2016-01-01"),
                                   (5000, "2016-01-01")], "parcelid long, day string").selectExpr("parcelid", "CAST(day AS DATE) AS transactiondate")
    kept = maybe_sold(snapshots, sales.selectExpr("*", "year(transactiondate) AS _sale_year"))
    assert sorted(r["parcelid"] for r in kept.collect()) == [5, 1999]
    assert sorted(r["area"] for r in match_sales(sales, snapshots).collect()) == [10.0, 10.0, 3998.0]
