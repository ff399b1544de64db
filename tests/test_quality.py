"""Rule checks, current-state merges and change logs."""

import pytest
from pyspark.sql import functions as F

from parcelval.operators.history import change_log, merge_latest
from parcelval.operators.quality import split_clean
from parcelval.plans import quality_jobs as Q
from tests.oracle import assert_same_rows, duckdb_result
from tests.test_plans import plan_text

CASES = [
    (Q.validate_property_snapshot, Q.VIOLATIONS_SQL),
    (Q.upsert_latest_parcel_state, Q.LATEST_STATE_SQL),
    (Q.snapshot_change_log, Q.CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    assert_same_rows(job(spark, folder), duckdb_result(folder, sql))


def test_quarantine_takes_repeats_and_bad_rows(spark):
    rows = [(1, 2016, "true", None), (1, 2016, "true", None), (2, 2016, "True", None), (3, 2016, None, "123")]
    df = spark.createDataFrame(rows, "parcelid long, snapshot_year int, hashottuborspa string, censustractandblock string")
    rules = {"hashottuborspa": F.col("hashottuborspa") == "true",
             "censustractandblock": F.col("censustractandblock").rlike(r"^[0-9]{14}$")}
    clean, quarantine = split_clean(df, ["parcelid", "snapshot_year"], rules)
    assert sorted(r["parcelid"] for r in clean.collect()) == [1]
    assert sorted(r["parcelid"] for r in quarantine.collect()) == [1, 2, 3]


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark, tmp_path):
    columns = "parcelid long, snapshot_year int, hashottuborspa string"
    spark.createDataFrame([(i // 2 if i < 6 else i, 2016, "true") for i in range(50)], columns).write.parquet(f"{tmp_path}/rows")
    rules = {"hashottuborspa": F.col("hashottuborspa") == "true"}
    clean, quarantine = split_clean(spark.read.parquet(f"{tmp_path}/rows"), ["parcelid", "snapshot_year"], rules)
    assert clean.count() == 47 and sorted(r["parcelid"] for r in quarantine.collect()) == [0, 1, 2]
    assert "BroadcastHashJoin" in plan_text(spark, clean) and "SortMergeJoin" not in plan_text(spark, clean)
    assert "Join" not in plan_text(spark, quarantine)


def test_merge_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([(1, 2016, 5.0), (2, 2016, 7.0)], "parcelid long, snapshot_year int, v double")
    b = spark.createDataFrame([(1, 2017, None), (3, 2017, 1.0)], "parcelid long, snapshot_year int, v double")
    once = merge_latest(merge_latest(None, a), b)
    again = merge_latest(once, b)
    older_after = merge_latest(once, a)
    expected = sorted(once.collect())
    assert sorted(again.collect()) == expected == sorted(older_after.collect())
    got = {r["parcelid"]: (r["v"], r["first_year"], r["last_year"]) for r in expected}
    assert got == {1: (None, 2016, 2017), 2: (7.0, 2016, 2016), 3: (1.0, 2017, 2017)}


def test_change_log_cases(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 2.0)], "parcelid long, s string, v double")
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b ", None), (4, "d", 0.0)], "parcelid long, s string, v double")
    got = {r["parcelid"]: (r["change"], r["changed_columns"]) for r in change_log(old, new).collect()}
    assert got == {1: ("unchanged", []), 2: ("changed", ["s"]), 3: ("removed", []), 4: ("added", [])}
