"""Loading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelval.sources.readers import (
    read_area_centres,
    read_parcel_snapshots,
    read_recorded_sales,
    read_search_space,
    table_path,
)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_parcel_snapshots(spark, table_path(folder, "parcel_snapshots"))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_recorded_sales(spark, table_path(folder, "recorded_sales"))


def centres(spark: SparkSession, folder: str) -> DataFrame:
    return read_area_centres(spark, table_path(folder, "area_centres"))


def search_space(spark: SparkSession, folder: str) -> DataFrame:
    return read_search_space(spark, table_path(folder, "search_space"))
