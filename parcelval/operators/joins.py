"""Joins of sales to the snapshot of their transaction year, and of yearly predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelval.schema import PARCEL_COLUMNS, SALES_COLUMNS


# Bits that mark the parcels sold in a year: 16 MB, however many parcels there are.
SOLD_BITS = 1 << 27


def _sales_with_year(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_sale_year", F.year("transactiondate").cast("int"))


def maybe_sold(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """``snapshots`` without most rows that have no sale in their year; all rows with one stay.

    Every sale sets the bit that its parcel and ``_sale_year`` hash to. The bits
    are broadcast, so rows without a sale needn't be shuffled to find that out.
    """
    bit = lambda year: F.pmod(F.xxhash64(F.col("parcelid").cast("long"), F.col(year).cast("long")), F.lit(SOLD_BITS))
    marks = sales.select(bit("_sale_year").alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks"))
    at = F.bitmap_bit_position(bit("snapshot_year"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (snapshots.withColumn("_bucket", F.bitmap_bucket_number(bit("snapshot_year"))).join(F.broadcast(marks), "_bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(snapshots.columns))


def join_sales_to_snapshot(sales: DataFrame, snapshots: DataFrame, how: str = "left") -> DataFrame:
    """Each sale row with the snapshot row of the same parcel and transaction year.

    The output keeps the sale's columns, then the snapshot's ``snapshot_year``
    and attributes; on a left join an unmatched sale has them all null. Both
    sides are large at scale, so this is a shuffle join on (parcelid, year);
    a parcel sold many times only repeats a key on the sales side. Most parcels
    aren't sold in a year and leave before the shuffle.
    """
    dated = _sales_with_year(sales)
    s = dated.alias("s")
    # The bits of a stream's sales are never complete.
    p = (snapshots if sales.isStreaming else maybe_sold(snapshots, dated)).alias("p")
    cond = (F.col("s.parcelid") == F.col("p.parcelid")) & (F.col("s._sale_year") == F.col("p.snapshot_year"))
    sale_cols = [F.col(f"s.{c}") for c in sales.columns]
    snap_cols = [F.col(f"p.{c}") for c in snapshots.columns if c != "parcelid"]
    return s.join(p, cond, how).select(*sale_cols, *snap_cols)


def enrich_sales(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join: one output row per sale row, snapshot columns null when unmatched."""
    return join_sales_to_snapshot(sales, snapshots, "left")


def match_sales(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Inner join: only sales whose parcel is in that year's snapshot."""
    return join_sales_to_snapshot(sales, snapshots, "inner")


ENRICHED_COLUMNS = SALES_COLUMNS + [c for c in PARCEL_COLUMNS if c != "parcelid"]

# Most group rows that are broadcast, and over how many copies a larger table's keys are spread.
BROADCAST_GROUPS = 500_000
SALTS = 16


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str], most_broadcast: int = BROADCAST_GROUPS) -> DataFrame:
    """``df`` with the columns of ``groups``, which has one row per key; null keys match nothing.

    ``groups`` is counted first: pass a written table. Up to ``most_broadcast``
    rows are broadcast, so ``df`` isn't shuffled. A larger table is repeated
    ``SALTS`` times and the rows of each key are spread over the repeats, so a
    hot key isn't one task's work.
    """
    if groups.count() <= most_broadcast:
        joined = df.join(F.broadcast(groups), keys, "left")
    else:
        repeats = groups.withColumn("_salt", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SALTS)])))
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS).cast("long")))
        joined = salted.join(repeats, [*keys, "_salt"], "left")
    return joined.select(*df.columns, *[c for c in groups.columns if c not in keys])
