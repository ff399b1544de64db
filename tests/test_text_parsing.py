"""Hand-worked cases of number text, listed values, medians and published models."""

import statistics

import pytest
from pyspark.sql import functions as F

from parcelval.functions.codes import decimal_number, digits_suffix
from parcelval.functions.flags import flag_is_valid, flag_number
from parcelval.operators.medians import group_median
from parcelval.operators.quality import rule_violations
from parcelval.plans import encode_jobs
from parcelval.plans import model_jobs as MJ
from tests.oracle import assert_same_rows, duckdb_result


def test_text_with_a_final_newline_is_no_number(spark):
    rows = spark.createDataFrame([("1\n", "60371066461001\n"), ("1", "60371066461001")], "flag string, code string")
    got = rows.select(flag_is_valid(F.col("flag")), flag_number(F.col("flag")), decimal_number(F.col("code")),
                      digits_suffix(F.col("code"), 9)).collect()
    assert [tuple(r) for r in got] == [(False, None, None, None), (True, 1.0, 60371066461001.0, 461001)]


def test_numbers_beyond_a_double_are_null(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("6.0e2",)], "code string")
    assert [r[0] for r in rows.select(decimal_number(F.col("code"))).collect()] == [None, None, 600.0]


def test_census_rule_rejects_a_final_newline(spark):
    rows = spark.createDataFrame([(1, "60371066461001\n"), (2, "60371066461001")], "parcelid long, censustractandblock string")
    rules = {"censustractandblock": F.col("censustractandblock").rlike(r"^[0-9]{14}\z")}
    assert [r["parcelid"] for r in rule_violations(rows, ["parcelid"], rules).collect()] == [1]


def test_medians_do_not_need_reused_exchanges(spark):
    rows = spark.range(40_000).select((F.col("id") % 7).alias("g"), F.pmod(F.xxhash64("id"), F.lit(10_007)).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["g"]: r["median"] for r in group_median(rows, ["g"], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = {}
    for r in rows.collect():
        values.setdefault(r["g"], []).append(r["v"])
    assert got == {g: statistics.median(v) for g, v in values.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_full_bath_room_count(spark, request, name):
    folder = request.getfixturevalue("odd" if name == "odd" else "sf001")
    assert_same_rows(encode_jobs.full_bath_room_count(spark, folder), duckdb_result(folder, encode_jobs.FULL_BATH_ROOMS_SQL))


def test_the_newest_model_is_loaded(spark, sf0001):
    MJ.refit_model(spark, sf0001)
    second, _ = MJ.refit_model(spark, sf0001)
    assert MJ.latest_model(spark, sf0001).uid == second.uid
