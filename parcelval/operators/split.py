"""Label trimming and a seeded, repeatable holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 1 << 30


def trim_label(df: DataFrame, label: str = "logerror", bound: float = 0.4) -> DataFrame:
    """Keep rows with |label| <= bound; a null label is dropped."""
    return df.where(F.abs(F.col(label)) <= F.lit(bound))


def row_fraction(cols: list[str], seed: int) -> Column:
    """A number in [0, 1) that depends only on the row's values in ``cols`` and the seed.

    It ignores partitioning and row order, so exact copies share it and reruns agree.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(HASH_BUCKETS)).cast("double") / F.lit(float(HASH_BUCKETS))


def holdout_split(df: DataFrame, valid_share: float = 0.1, seed: int = 42, cols: list[str] | None = None,
                  out: str = "split") -> DataFrame:
    """Add ``out`` = 'valid' for about ``valid_share`` of rows, else 'train'."""
    cols = cols or df.columns
    return df.withColumn(out, F.when(row_fraction(cols, seed) < F.lit(valid_share), F.lit("valid"))
                         .otherwise(F.lit("train")))
