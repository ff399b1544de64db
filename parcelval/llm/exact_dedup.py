"""Exact deduplication over an extendible-hash index kept in shared files.

Every distinct text is one index entry under the 64-bit hash of its bytes. The
directory doubles until no bucket holds more than its capacity; a bucket that
already fits keeps its shorter prefix. Buckets are written in key order, each
file being the range of one owner task. Different texts with the same hash form
a chain, told apart by their bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

BUCKET_CAPACITY = 100_000


def hash_key(text: Column, bits: int = 64) -> Column:
    """The leading ``bits`` of the text's hash; fewer bits make collisions likelier."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits) if bits < 64 else F.xxhash64(text)


def _prefix(key: Column, depth: Column | int, bits: int) -> Column:
    """The first ``depth`` bits of a key of ``bits`` bits."""
    if isinstance(depth, int):
        return F.shiftrightunsigned(key, bits - depth) if depth else F.lit(0).cast("long")
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (F.lit(bits) - depth).cast("int")))


def directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY, bits: int = 64) -> tuple[DataFrame, int]:
    """The directory over ``entries.key`` and its depth.

    One row per prefix of the final depth: ``prefix`` and the ``local_depth``
    of its bucket, the shortest prefix under which at most ``capacity`` entries
    lie. Doubling stops at ``bits``, where only a chain is left to hold.
    """
    depth = min(bits, max(0, math.ceil(math.log2(max(1, entries.count()) / capacity))))
    while True:
        slots = entries.groupBy(_prefix(F.col("key"), depth, bits).alias("prefix")).agg(F.count("*").alias("n"))
        if depth == bits or (slots.agg(F.max("n")).first()[0] or 0) <= capacity:
            break
        depth += 1
    levels = slots.select("prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    under = levels.withColumn("above", _prefix(F.col("prefix"), F.col("level"), depth)) if depth else \
        levels.withColumn("above", F.lit(0).cast("long"))
    sizes = under.groupBy("level", "above").agg(F.sum("n").alias("held"))
    return (under.join(sizes, ["level", "above"])
            .groupBy("prefix")
            .agg(F.min(F.when((F.col("held") <= capacity) | (F.col("level") == depth), F.col("level"))).alias("local_depth")),
            depth)


def find_buckets(rows: DataFrame, slots: DataFrame, depth: int, bits: int = 64) -> DataFrame:
    """``rows`` with the ``local_depth`` and ``bucket`` that the directory names for their ``key``."""
    return (rows.withColumn("prefix", _prefix(F.col("key"), depth, bits)).join(F.broadcast(slots), "prefix").drop("prefix")
            .withColumn("bucket", _prefix(F.col("key"), F.col("local_depth"), bits)))


def build_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = BUCKET_CAPACITY,
                bits: int = 64) -> DataFrame:
    """The index alone, as ``index_and_directory`` writes it."""
    return index_and_directory(docs, id_col, text, capacity, bits)[0]


def index_and_directory(docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = BUCKET_CAPACITY,
                        bits: int = 64) -> tuple[DataFrame, DataFrame, int]:
    """Write the index of the distinct texts of ``docs``; returns it with its directory and the directory's depth.

    One row per distinct text: ``bucket`` and ``local_depth``, ``key``,
    ``chain`` (position among the texts with that key), ``chained`` (how many
    there are), ``chain_text`` (kept only where there are several),
    ``text_sha256``, ``group_size`` and ``keep_id``, the largest id. Null texts
    count as empty. Copies are merged before they are shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = (docs.select(F.col(id_col).alias("id"), body.alias("body"), hash_key(body, bits).alias("key"))
             .groupBy("key", "body").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
             .withColumn("text_sha256", F.sha2(F.col("body"), 256)))
    same_key = Window.partitionBy("key")
    chains = texts.withColumns({
        "chain": F.row_number().over(same_key.orderBy("text_sha256", "body")) - 1,
        "chained": F.count("*").over(same_key),
    }).withColumn("chain_text", F.when(F.col("chained") > 1, F.col("body"))).drop("body")
    entries = cut_lineage(chains)
    slots, depth = directory(entries, capacity, bits)
    slots = cut_lineage(slots)
    placed = find_buckets(entries, slots, depth, bits)
    return cut_lineage(placed.repartitionByRange("local_depth", "bucket", "key")
                       .sortWithinPartitions("local_depth", "bucket", "key", "chain")), slots, depth


def match_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = BUCKET_CAPACITY,
                 bits: int = 64) -> DataFrame:
    """Every row's id with its group of equal texts.

    Returns the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. The directory names a row's bucket, and the key
    its entry there; only rows of a chain compare bytes.
    Rows that repeat an id are all marked kept when that id is.
    """
    index, slots, depth = index_and_directory(docs, id_col, text, capacity, bits)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = find_buckets(docs.select(F.col(id_col), hash_key(body, bits).alias("key"), body.alias("body")), slots, depth, bits)
    place = ["local_depth", "bucket", "key"]
    found = ["keep_id", "group_size", "text_sha256"]
    matched = rows.drop("body").join(index.where("chained = 1").select(*place, *found), place).drop(*place)
    chains = index.where("chained > 1").select(*place, F.col("chain_text").alias("body"), *found)
    if not chains.isEmpty():
        matched = matched.unionByName(rows.join(chains, [*place, "body"]).drop(*place, "body"))
    return matched.select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = BUCKET_CAPACITY,
                bits: int = 64) -> DataFrame:
    """``docs`` with one row left of every group of equal texts, the one with the largest id.

    Of rows that agree in id and text, one stays. Null texts count as empty.
    """
    index, slots, depth = index_and_directory(docs, id_col, text, capacity, bits)
    heads = index.select("local_depth", "bucket", "key", F.col("keep_id").alias("id"), "chain_text")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = find_buckets(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), hash_key(body, bits).alias("key"),
                                    body.alias("body")), slots, depth, bits).alias("rows")
    is_head = ((F.col("rows.local_depth") == F.col("heads.local_depth")) & (F.col("rows.bucket") == F.col("heads.bucket"))
               & (F.col("rows.key") == F.col("heads.key")) & F.col("rows.id").eqNullSafe(F.col("heads.id"))
               & (F.col("chain_text").isNull() | (F.col("body") == F.col("chain_text"))))
    chained = F.when(F.col("chain_text").isNotNull(), F.col("chain_text"))
    kept = rows.join(heads.alias("heads"), is_head).select("doc", "rows.key", "rows.id", chained.alias("chained"))
    return kept.groupBy("key", "id", "chained").agg(F.first("doc").alias("doc")).select("doc.*")
