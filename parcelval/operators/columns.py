"""Projections and schema-driven column rewrites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelval.schema import DROP_BAD, DROP_MISSING, DROP_UNUSEFUL, KEY_AND_LABEL


def drop_feature_groups(df: DataFrame, missing: bool = True, unuseful: bool = True, bad: bool = True,
                        extra: Iterable[str] = ()) -> DataFrame:
    """Drop the key, the label and the switchable drop lists; absent names are ignored."""
    names = list(KEY_AND_LABEL) + list(extra)
    if missing:
        names += DROP_MISSING
    if unuseful:
        names += DROP_UNUSEFUL
    if bad:
        names += DROP_BAD
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` and keep rows where none is null."""
    return df.select(*cols).dropna(how="any", subset=cols)


def narrow_floats(df: DataFrame) -> DataFrame:
    """Cast every double column to 32-bit float (nearest, ties to even)."""
    return df.select(*[F.col(f.name).cast("float").alias(f.name) if isinstance(f.dataType, T.DoubleType)
                       else F.col(f.name) for f in df.schema.fields])


def fill_categories(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Replace null in the categorical ``cols`` by ``value``."""
    return df.fillna(value, subset=cols)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def one_hot_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Observed non-null levels per column; they become column names, so they are brought to the driver."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("string").alias("level"))
                                           for c in cols])).alias("e")).select("e.*")
    levels = stacked.where(F.col("level").isNotNull()).distinct()
    out: dict[str, list] = {c: [] for c in cols}
    for r in levels.collect():
        out[r["column_name"]].append(r["level"])
    types = dict(df.dtypes)
    for c in cols:
        if types[c] in ("double", "float", "int", "bigint"):
            out[c] = sorted({float(v) for v in out[c]})
        else:
            out[c] = sorted(out[c])
    return out


def one_hot(df: DataFrame, levels: dict[str, list], null_indicator: bool = True) -> tuple[DataFrame, list[str]]:
    """Replace each column in ``levels`` by ``{col}_{level}`` 0/1 columns and a null column."""
    new_cols = []
    names = []
    for c, values in levels.items():
        for v in values:
            text = str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)
            label = f"{c}_{text}".replace(".", "_").replace("`", "_")
            new_cols.append(F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(label))
            names.append(label)
        if null_indicator:
            label = f"{c}_nan"
            new_cols.append(F.col(c).isNull().cast("double").alias(label))
            names.append(label)
    keep = [F.col(c) for c in df.columns if c not in levels]
    return df.select(*keep, *new_cols), names
