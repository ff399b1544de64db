"""Exact and approximate medians per group.

The exact median never gathers a group into one task. Values are range
partitioned on (group, value), so a hot group spreads over many tasks; the
per-partition counts of each group (at most one row per partition and group)
give every partition's first global rank, and only the one or two partitions
holding the middle ranks of a group are ranked locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelval.session import cut_lineage


def group_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """One row per group with a non-null value: keys and the exact median of ``value``.

    An even count averages the two middle values.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    # Written once: every branch below must see the same partitions.
    ordered = cut_lineage(base.repartitionByRange(n_parts, *keys, "_v").withColumn("_p", F.spark_partition_id()))

    counts = ordered.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(whole)))
    ranks = F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    targets = (counts.select(*keys, "_p", "_before", "_c", F.explode(ranks).alias("_rank"))
               .where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_c")))
               .select(*keys, "_p", (F.col("_rank") - F.col("_before")).alias("_local")))

    holding = ordered.join(targets.select(*keys, "_p").distinct(), on=[*keys, "_p"], how="left_semi")
    local = Window.partitionBy(*keys, "_p").orderBy("_v")
    ranked = holding.withColumn("_local", F.row_number().over(local))
    picked = ranked.join(targets, on=[*keys, "_p", "_local"], how="inner")
    return picked.groupBy(*keys).agg(F.avg("_v").alias(out))


def approx_group_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                        accuracy: int = 10000) -> DataFrame:
    """One row per group: an actual value whose rank is within about n / accuracy of the middle."""
    return df.groupBy(*keys).agg(F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias(out))


# Calendar dimensions of a date, used for label medians per period.
PERIOD_DIMENSIONS = {
    "year": lambda d: F.year(d),
    "month": lambda d: F.month(d),
    "quarter": lambda d: F.quarter(d),
}


def fit_period_medians(df: DataFrame, date: str, value: str, exact: bool = True,
                       accuracy: int = 10000) -> DataFrame:
    """(_dim, _period, _median): medians of ``value`` per year, calendar month and quarter.

    All three dimensions are stacked into one (dimension, period) key so a
    single median job serves them; months and quarters pool across years.
    Fit on training rows only, then attach to any table with
    ``apply_period_medians``.
    """
    stacked = df.select(F.col(value).alias("_value"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("_dim"), fn(F.col(date)).cast("int").alias("_period"))
        for name, fn in PERIOD_DIMENSIONS.items()])).alias("_e")).select("_e._dim", "_e._period", "_value")
    if exact:
        return group_median(stacked, ["_dim", "_period"], "_value", out="_median")
    return approx_group_median(stacked, ["_dim", "_period"], "_value", out="_median", accuracy=accuracy)


def apply_period_medians(df: DataFrame, medians: DataFrame, date: str) -> DataFrame:
    """Attach ``{dim}_median`` for the row's period; the medians table is bounded by the calendar."""
    out = df
    for name, fn in PERIOD_DIMENSIONS.items():
        m = medians.where(F.col("_dim") == F.lit(name)).select(
            F.col("_period").alias(f"_{name}_period"), F.col("_median").alias(f"{name}_median"))
        out = (out.withColumn(f"_{name}_period", fn(F.col(date)).cast("int"))
               .join(F.broadcast(m), on=f"_{name}_period", how="left").drop(f"_{name}_period"))
    return out


def period_medians(df: DataFrame, date: str, value: str, exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """Attach the median ``value`` of the row's year, calendar month and quarter, fitted on ``df``."""
    return apply_period_medians(df, fit_period_medians(df, date, value, exact, accuracy), date)
