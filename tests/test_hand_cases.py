"""Small hand-worked cases for the column functions and operators, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F
from parcelval.functions.codes import FIXED_CODE_LISTS, decimal_number, digits_suffix, fixed_code
from parcelval.functions.dates import month_of, quarter_of_month, year_offset
from parcelval.functions.flags import flag_is_valid, flag_number
from parcelval.operators.medians import group_median, period_medians
from parcelval.operators.split import holdout_split, trim_label

PAIRS = [(2.0, 3.0), (2.0, None), (None, None)]
MERGES = {
    ("max", None): [3, 2, None], ("max", -1): [3, 2, None],
    ("min", None): [2, 2, None], ("min", -1): [2, None, None],
    ("mean", None): [2.5, 2, None], ("mean", -1): [2.5, 0.5, None],
    ("sum", None): [5, None, None], ("sum", -1): [5, 1, -2],
    ("dif", None): [-1, None, None], ("dif", -1): [None, 3, 0],
}


def test_flags(spark):
    df = spark.createDataFrame([("true",), ("Y",), ("0",), (None,), ("false",), (" true",), ("1.5",)], "f string")
    got = [(r["n"], r["ok"]) for r in df.select(flag_number(F.col("f")).alias("n"),
                                                 flag_is_valid(F.col("f")).alias("ok")).collect()]
    assert got == [(1.0, True), (1.0, True), (0.0, True), (None, True), (None, False), (None, False), (1.5, True)]


def test_fixed_codes_land_use(spark):
    df = spark.createDataFrame([(31.0,), (261.0,), (291.0,), (272.0,), (None,)], "c double")
    got = [r[0] for r in df.select(fixed_code(F.col("c"), FIXED_CODE_LISTS["propertylandusetypeid"])).collect()]
    assert got == [0, 7, 24, 25, -1]


def test_census_parts(spark):
    df = spark.createDataFrame([("60371066461001",), ("6037",), (None,), ("6.0371066461e+13",), ("60371066.461001",)],
                               "c string")
    got = [(r["s"], r["n"]) for r in df.select(digits_suffix(F.col("c"), 9).alias("s"),
                                                decimal_number(F.col("c")).alias("n")).collect()]
    assert got[0] == (461001, 60371066461001.0)
    assert got[1] == (None, 6037.0) and got[2] == (None, None)
    assert got[3] == (None, 60371066461000.0) and got[4][1] == 60371066.461001


def test_date_parts(spark):
    df = spark.createDataFrame([("2017-11-05",)], "d string").select(F.to_date("d").alias("d"))
    r = df.select(year_offset(F.col("d")).alias("y"), month_of(F.col("d")).alias("m"),
                  quarter_of_month(month_of(F.col("d"))).alias("q")).collect()[0]
    assert (r["y"], r["m"], r["q"]) == (1, 11, 4)


def test_trim_keeps_bounds(spark):
    df = spark.createDataFrame([(-0.4,), (0.4,), (0.41,), (None,)], "logerror double")
    assert sorted(r[0] for r in trim_label(df).collect()) == [-0.4, 0.4]


def test_medians_interpolate_and_pool(spark):
    rows = [("2016-01-10", 1.0), ("2016-01-11", 2.0), ("2017-01-10", 3.0), ("2017-01-12", 10.0), ("2017-02-01", None)]
    df = spark.createDataFrame(rows, "d string, v double").withColumn("d", F.to_date("d"))
    got = period_medians(df, "d", "v").collect()
    by_year = {r["d"].year: r["year_median"] for r in got}
    assert by_year == {2016: 1.5, 2017: 6.5}
    assert {r["month_median"] for r in got if r["d"].month == 1} == {2.5}
    assert {r["quarter_median"] for r in got} == {2.5}


def test_median_of_hot_group_spread_over_partitions(spark):
    df = spark.range(0, 10001).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.col("id").cast("double").alias("v"))
    got = {r["g"]: r["median"] for r in group_median(df, ["g"], "v", partitions=16).collect()}
    exp = df.groupBy("g").agg(F.median("v").alias("m")).collect()
    assert got == {r["g"]: r["m"] for r in exp}


def test_holdout_split_is_stable(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    one = holdout_split(df, 0.1, 42).where(F.col("split") == "valid")
    two = holdout_split(df.repartition(13), 0.1, 42).where(F.col("split") == "valid")
    n = one.count()
    assert abs(n - 2000) <= 3 * math.sqrt(0.09 * 20000) + 1
    assert one.exceptAll(two).count() == 0 and two.count() == n
