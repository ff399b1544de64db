"""What was already known when a sale took place.

A sale has two dates: the day it was sold and the moment it was recorded. Only
records that arrived before the day of a sale may inform its features. Labels
are first summed per key and day of arrival, so a key has no more rows than
there are days: running totals over the days stay small however many sales a
zip code has, and sales look their total up by key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALE_KEY = ["parcelid", "transactiondate", "logerror"]
MICROS_PER_DAY = 86_400_000_000


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per sale, however often it was delivered, with its ``first_recorded_at``."""
    return sales.groupBy(*SALE_KEY).agg(F.min("recorded_at").alias("first_recorded_at"))


def day_sold() -> Column:
    """Days since 1970 of the sale."""
    return F.unix_date("transactiondate").cast("long")


def day_recorded() -> Column:
    """Days since 1970, in UTC, of the sale's first record."""
    return F.floor(F.unix_micros("first_recorded_at") / MICROS_PER_DAY)


def add_known_labels(sales: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_sales`` and ``{prefix}_mean_logerror`` to distinct sales.

    They count and average the labels of the other sales with the same ``key``
    that were recorded before the day of the sale. Without any the mean is null;
    a null key gives null in both. Labels are summed exactly, so a sale's own
    label leaves no trace even where it was recorded before its date.
    """
    label = F.col("logerror").cast("decimal(38,18)")
    arrived = (sales.where(F.col("logerror").isNotNull() & F.col(key).isNotNull())
               .select(F.col(key).alias("_key"), day_recorded().alias("_day"), F.lit(1).cast("long").alias("_n"), label.alias("_sum")))
    asked = (sales.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), day_sold().alias("_day")).distinct()
             .select("_key", "_day", F.lit(0).cast("long").alias("_n"), F.lit(0).cast("decimal(38,18)").alias("_sum")))
    days = arrived.unionByName(asked).groupBy("_key", "_day").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("_key", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_known"),
                        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total"))
    own = F.coalesce(F.col("logerror").isNotNull() & (day_recorded() < day_sold()), F.lit(False))
    n = F.col("_known") - own.cast("long")
    total = F.col("_total") - F.when(own, label).otherwise(0)
    joined = sales.join(known, (F.col(key) == F.col("_key")) & (day_sold() == F.col("_day")), "left")
    return joined.select(*sales.columns, n.alias(f"{prefix}_sales"),
                         F.when(n > 0, total.cast("double") / n).alias(f"{prefix}_mean_logerror"))
