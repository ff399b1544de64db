"""Error metrics of predictions against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_absolute_error(df: DataFrame, prediction: str = "prediction", label: str = "logerror",
                        by: list[str] | None = None) -> DataFrame:
    """Per group: rows_used (non-null labels) and mae = mean |prediction - label| over them."""
    used = F.when(F.col(label).isNotNull(), F.abs(F.col(prediction) - F.col(label)))
    aggs = [F.count(F.col(label)).alias("rows_used"), F.avg(used).alias("mae")]
    return df.groupBy(*(by or [])).agg(*aggs)
