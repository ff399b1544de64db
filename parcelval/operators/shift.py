"""How far a marked part of a table is distributed like the whole, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

VALUE = ["number", "text"]


def largest_gaps(rows: DataFrame, columns: list[str], group: str, marked: str) -> DataFrame:
    """Per group and column, the largest gap between the distributions of all and of the marked rows.

    ``marked`` is a boolean column. Returns (group, column_name, rows, marked,
    rows_filled, marked_filled, largest_gap): the gap is the largest difference,
    over all values, between the shares of filled rows up to that value; null
    where either side has none. Numbers compare as numbers, text by code point.

    Only distinct values with their counts are sorted. They lie in ranges, each
    summed up by itself from what the ranges before it hold, so a column with
    as many values as rows isn't one task's work.
    """
    text = {name for name, kind in rows.dtypes if kind == "string"}
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    values = [F.struct(F.lit(c).alias("column_name"), (none["number"] if c in text else F.col(c).cast("double")).alias("number"),
                       (F.col(c) if c in text else none["text"]).alias("text")) for c in columns]
    counted = cut_lineage(rows.select(group, F.col(marked).cast("long").alias("_m"), F.explode(F.array(*values)).alias("v"))
                          .groupBy(group, "v.column_name", "v.number", "v.text")
                          .agg(F.count("*").alias("n"), F.sum("_m").alias("m")))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counted.groupBy(group, "column_name").agg(
        F.sum("n").alias("rows"), F.sum("m").alias("marked"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("rows_filled"),
        F.coalesce(F.sum(F.when(filled, F.col("m"))), F.lit(0)).alias("marked_filled"))

    scope = [group, "column_name"]
    ranged = cut_lineage(counted.where(filled).repartitionByRange(*scope, *VALUE).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*scope).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*scope, "_range").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).select(
        *scope, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "m")])
    within = Window.partitionBy(*scope, "_range").orderBy(*VALUE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.join(before, [*scope, "_range"]).join(totals.select(*scope, "rows_filled", "marked_filled"), scope)
    share = lambda c, total: F.try_divide(F.col(f"{c}_before") + F.sum(c).over(within), F.col(total))
    gaps = summed.select(*scope, F.abs(share("n", "rows_filled") - share("m", "marked_filled")).alias("gap")).groupBy(*scope).agg(
        F.max("gap").alias("largest_gap"))
    return totals.join(gaps, scope, "left")
