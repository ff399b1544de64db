"""Values of jobs that change or summarise single columns."""

import numpy as np
import pytest

from parcelval.operators.columns import narrow_floats
from parcelval.plans import group_jobs, tables


def test_narrowed_floats_are_the_nearest(spark):
    values = [0.1, -1e-50, 16777217.0, 60371066461001.0, None]
    narrowed = narrow_floats(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double"))
    assert dict(narrowed.dtypes) == {"id": "bigint", "v": "float"}
    assert [r["v"] for r in narrowed.orderBy("id").collect()] == [None if v is None else float(np.float32(v)) for v in values]


def test_approximate_zip_medians_lie_near_the_exact_ones(spark, sf0001):
    approximate = group_jobs.approx_zip_medians(spark, sf0001).toPandas().set_index(["snapshot_year", "regionidzip"]).sort_index()
    snapshots = tables.snapshots(spark, sf0001).toPandas()
    groups = snapshots.groupby(["snapshot_year", "regionidzip"])["taxvaluedollarcnt"]
    column = next(c for c in approximate.columns if "median" in c)
    checked = 0
    for key, values in groups:
        values = values.dropna()
        if len(values):
            # The approximation gives an actual value next to the middle.
            low, high = values.quantile([0.4, 0.6], interpolation="nearest") if len(values) > 10 else (values.min(), values.max())
            assert low - 1e-6 <= approximate.loc[key, column] <= high + 1e-6
            checked += 1
    assert checked > 5 and approximate[column].notna().sum() == pytest.approx(checked)
