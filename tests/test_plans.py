"""Plan checks: no cartesian products, no unpartitioned windows, filters and pruning reach the scan."""

import pytest

from parcelval.operators.joins import join_groups
from parcelval.plans import encode_jobs, group_jobs, ingest_jobs


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


@pytest.mark.parametrize("job", [group_jobs.zip_group_counts, group_jobs.zip_group_deviation,
                                 encode_jobs.encode_frequent_codes], ids=lambda job: job.__name__)
def test_snapshots_are_not_shuffled_on_hot_keys(spark, sf0001, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(spark, job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in text
    assert "hashpartitioning" not in text and "Window" not in text and "CartesianProduct" not in text


def test_groups_too_many_to_broadcast_give_the_same_rows(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)] + [(1, None)], "i int, k string")
    groups = rows.where("k IS NOT NULL").groupBy("k").count()
    small, large = join_groups(rows, groups, ["k"]), join_groups(rows, groups, ["k"], most_broadcast=0)
    assert small.columns == large.columns == ["i", "k", "count"]
    assert sorted(small.collect(), key=str) == sorted(large.collect(), key=str)
    assert large.count() == 301 and large.where("k = 'hot' AND count = 200").count() == 200


def test_sales_scan_prunes_and_pushes_the_date_range(spark, sf0001):
    text = plan_text(spark, ingest_jobs.read_sales_files(spark, sf0001))
    assert "GreaterThanOrEqual(transactiondate" in text and "LessThan(transactiondate" in text


def test_projection_reads_only_needed_columns(spark, sf0001):
    text = plan_text(spark, group_jobs.zip_group_counts(spark, sf0001))
    assert "ReadSchema: struct<parcelid:bigint,snapshot_year:int,regionidzip:double>" in text
