"""Rule checks on raw snapshot rows, with a quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

# A valid census tract-and-block code: exactly 14 ASCII digits.
CENSUS_CODE = r"^[0-9]{14}\z"


def snapshot_rules() -> dict[str, Column]:
    """Column name -> condition a non-null value must meet."""
    return {
        "hashottuborspa": F.col("hashottuborspa") == F.lit("true"),
        "fireplaceflag": F.col("fireplaceflag") == F.lit("true"),
        "taxdelinquencyflag": F.col("taxdelinquencyflag") == F.lit("Y"),
        "censustractandblock": F.col("censustractandblock").rlike(CENSUS_CODE),
    }


def rule_violations(df: DataFrame, key: list[str], rules: dict[str, Column] | None = None) -> DataFrame:
    """(key..., column_name, bad_value) for every non-null value that breaks its column's rule."""
    rules = rules or snapshot_rules()
    checks = F.array(*[F.when(F.col(c).isNotNull() & ~cond, F.struct(F.lit(c).alias("column_name"),
                                                                     F.col(c).cast("string").alias("bad_value")))
                       for c, cond in rules.items()])
    return (df.select(*key, F.explode(F.filter(checks, lambda e: e.isNotNull())).alias("v"))
            .select(*key, "v.column_name", "v.bad_value"))


def repeated_keys(df: DataFrame, key: list[str], report_column: str) -> DataFrame:
    """One violation row per repeat of a key beyond its first occurrence."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.select(*key, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_r")).select(
        *key, F.lit(report_column).alias("column_name"), F.col(report_column).cast("string").alias("bad_value"))


def split_clean(df: DataFrame, key: list[str], rules: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): rows without any violation, one copy per key; everything else.

    Every input row lands in exactly one of the two. Only rows of repeated
    keys (found with a count per key) go through a multiset difference. The
    keys and their rows are written first: few keys are then broadcast, and the
    other rows are never shuffled.
    """
    rules = rules or snapshot_rules()
    ok = F.lit(True)
    for c, cond in rules.items():
        ok = ok & (F.col(c).isNull() | cond)
    good, bad = df.where(ok), df.where(~ok)
    repeated = cut_lineage(good.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key))
    single = good.join(repeated, on=key, how="left_anti")
    copies = cut_lineage(good.join(repeated, on=key, how="left_semi"))
    kept = cut_lineage(copies.dropDuplicates(key))
    return single.unionByName(kept), bad.unionByName(copies.exceptAll(kept))
