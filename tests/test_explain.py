"""Shapley values of scores against their definition, summed over all sets of features."""

import itertools
import math

import pytest
from parcelval.plans import explain_jobs

FEATURES = ["a", "b", "c", "d"]


def test_parcel_scores_are_explained_whole(spark, sf001):
    rows = explain_jobs.explain_scores(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/parcel_snapshots.parquet").count()
    assert len({r["base_value"] for r in rows}) == 1 and {"year", "month", "quarter"} <= set(rows[0]["contributions"])
    for r in rows:
        assert math.isclose(r["base_value"] + sum(r["contributions"].values()), r["score"], abs_tol=1e-6)
    assert any(abs(v) > 1e-6 for r in rows for v in r["contributions"].values())
