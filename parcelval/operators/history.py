"""Snapshot history: current-state merge and change logs between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(state: DataFrame | None, snapshot: DataFrame, key: str = "parcelid",
                 version: str = "snapshot_year") -> DataFrame:
    """Merge one snapshot into a keyed current-state table; the latest version wins.

    The state has the snapshot's columns without ``version`` plus
    ``first_year`` and ``last_year``. Each key keeps the attributes of its
    largest version; a null there overwrites an older value. Merging a
    snapshot again, or an older one after a newer, changes nothing. The merge
    is one aggregation per key, whose groups hold at most two rows.
    """
    attrs = [c for c in snapshot.columns if c not in (key, version)]
    incoming = snapshot.select(key, *attrs, F.col(version).alias("first_year"), F.col(version).alias("last_year"))
    rows = incoming if state is None else state.select(key, *attrs, "first_year", "last_year").unionByName(incoming)
    merged = rows.groupBy(key).agg(
        F.max_by(F.struct(*attrs), F.col("last_year")).alias("_latest"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    return merged.select(key, *[F.col(f"_latest.{c}").alias(c) for c in attrs], "first_year", "last_year")


def change_log(old: DataFrame, new: DataFrame, key: str = "parcelid", ignore: tuple[str, ...] = ()) -> DataFrame:
    """(key, change, changed_columns): added, removed, changed or unchanged per key.

    A full outer join on the key; comparison is null-safe and the changed
    column names come out sorted.
    """
    cols = sorted(c for c in old.columns if c != key and c not in ignore and c in new.columns)
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    change = (F.when(in_new & ~in_old, F.lit("added")).when(in_old & ~in_new, F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    empty = F.array().cast("array<string>")
    return joined.select(key, change.alias("change"),
                         F.when(in_old & in_new & (F.size(diffs) > 0), diffs).otherwise(empty).alias("changed_columns"))
