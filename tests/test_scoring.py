"""Scoring shapes: month scores, wide submission rows and period errors."""

from parcelval.operators.metrics import mean_absolute_error


def test_mean_absolute_error_skips_null_labels(spark):
    df = spark.createDataFrame([("a", 1.0, 0.5), ("a", 1.0, None), ("b", 0.0, None)], "s string, p double, y double")
    got = {r["s"]: (r["rows_used"], r["mae"]) for r in mean_absolute_error(df, "p", "y", by=["s"]).collect()}
    assert got == {"a": (1, 0.5), "b": (0, None)}
