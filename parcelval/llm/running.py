"""Running totals over groups of any size."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def running_totals(df: DataFrame, by: str, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the earlier rows of the same ``by`` group.

    ``order`` is a 64-bit hash column. Its leading bits cut every group into
    blocks of about ``BLOCK_ROWS`` rows, so a group that holds a third of all
    rows is summed by many tasks; only block sums are ordered per group. Rows
    that tie on ``order`` follow their other columns, so reruns agree. Nulls in
    ``by`` form one group. ``df`` is read three times: pass a written table.
    """
    bits = max(0, math.ceil(math.log2(max(1, df.count()) / BLOCK_ROWS)))
    block = F.shiftrightunsigned(F.col(order), 64 - bits) if bits else F.lit(0).cast("long")
    rows = df.withColumns({"_block": block, "_null": F.col(by).isNull()})
    keys = [by, "_null", "_block"]
    before = Window.partitionBy(by, "_null").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*[F.col(k).alias(f"_start{k}") for k in keys],
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_start{k}")) for k in keys])
    others = sorted(c for c in df.columns if c not in (order, by))
    within = (Window.partitionBy(*keys).orderBy(order, *others)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, same, "left")
            .withColumn(total, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .select(*df.columns, total))
