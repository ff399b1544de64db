"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over training time. Its integral is the
source's demand for words up to that time; a document is placed where that
demand reaches the words its source has supplied before it. Sources whose
target exceeds their size are read again, up to a fixed number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelval.llm.running import running_totals
from parcelval.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# How a source's weight moves over training, -1 to 1: at -0.5 it falls from 1.5 times to half its mean.
TRENDS = (-0.5, 0.0, 0.5)
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def demand(time: Column, trend: Column) -> Column:
    """Share of a source's target asked for by ``time`` (0 to 1): the integral of 1 + trend * (2t - 1)."""
    return time + trend * (time * time - time)


def time_of_demand(share: Column, trend: Column) -> Column:
    """The training time at which ``demand`` reaches ``share``."""
    b = F.lit(1.0) - trend
    return F.lit(2.0) * share / (b + F.sqrt(b * b + F.lit(4.0) * trend * share))


def source_targets(sizes: DataFrame, source: str = "source", weights: tuple[float, ...] = WEIGHTS,
                   trends: tuple[float, ...] = TRENDS, passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from every source.

    ``sizes`` has one row per source with its ``source_size``. Sources in order
    of code point, null last, take ``weights`` and ``trends`` in turn. Together
    they get as many words as all sources hold, in proportion to their weights;
    none gets more than ``passes`` times its size, and what is over goes to the
    others by weight. With ratio = cap / weight ascending, a source is capped
    when the share left for it and all later ones would exceed its ratio, so
    one ordered pass finds all capped sources. Empty sources get 0.
    """
    n = len(weights)
    by_name = Window.orderBy(F.col(source).isNull(), F.encode(F.col(source), "UTF-8"))
    turn = ((F.row_number().over(by_name) - 1) % n + 1).cast("int")
    rows = (sizes.withColumn("_turn", turn)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("_turn")))
            .withColumn("trend", F.element_at(F.array(*map(F.lit, trends)), F.col("_turn")))
            .withColumn("_cap", F.col("source_size") * F.lit(float(passes))))
    ratio = F.col("_cap") / F.col("weight")
    order = Window.orderBy(ratio, F.encode(F.col(source), "UTF-8"))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = ((F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    rows = rows.withColumn("_level", level).withColumn("_capped", ratio <= F.col("_level"))
    shared = F.min(F.when(~F.col("_capped"), F.struct(ratio, F.encode(F.col(source), "UTF-8"), F.col("_level").alias("level")))).over(all_rows)["level"]
    return rows.withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(
        F.col("weight") * shared)).drop("_turn", "_cap", "_level", "_capped")


def schedule(sized: DataFrame, id_col: str = "doc_id", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, trends: tuple[float, ...] = TRENDS,
             passes: int = MOST_PASSES) -> DataFrame:
    """The training times at which the mix reads every document.

    ``sized`` holds ids, sources and ``size`` in words, best as a written table
    without the texts. Adds ``source_size``, ``target``, ``times`` (one value
    between 0 and 1 per reading) and ``taken`` (words read, repeats counted). A
    source supplies its documents in a fixed shuffled order, again from the
    start once it is through; a reading counts when its middle word lies within
    the target, so a source misses its target by half a document at most.
    Documents without words are never read; a null source is one source.
    """
    ordered = sized.withColumn("_order", F.xxhash64(F.col(id_col), F.lit("curriculum")))
    sizes = sized.groupBy(source).agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, source, weights, trends, passes)).withColumnRenamed(source, "_source")
    placed = (running_totals(ordered, source, "_order", "size", "_before")
              .join(targets, F.col(source).eqNullSafe(F.col("_source")), "left"))

    def share(reading: Column) -> Column:
        words = reading * F.col("source_size") + F.col("_before") + F.col("size") / F.lit(2.0)
        return F.try_divide(words, F.col("target"))

    shares = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), share), lambda s: s <= 1.0)
    times = F.when(F.col("size") > 0, F.transform(shares, lambda s: time_of_demand(s, F.col("trend"))))
    return (placed.withColumn("times", F.coalesce(times, F.array().cast("array<double>")))
            .withColumn("taken", F.size("times") * F.col("size"))
            .drop("_order", "_before", "_source", "weight", "trend"))


def mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix reads them: one row per reading, range-sorted by training time.

    Columns are those of ``docs``. Documents may appear up to ``MOST_PASSES``
    times or not at all, as their source's target asks.
    """
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
                                   word_count(F.col(text)).alias("size")))
    narrow = cut_lineage(rows.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[source].alias("source"), "size"))
    readings = schedule(narrow, "id").select("row", F.explode("times").alias("time"))
    return (rows.select("row", "doc").join(readings, "row")
            .repartitionByRange("time", "row").sortWithinPartitions("time", "row")
            .select("doc.*"))
