"""Sharding by a weighted hash tree of regions, racks and shards.

A document descends the tree: at each node every child draws a number from the
document's key and the child's own name, scaled by the child's weight, and the
smallest draw wins. A draw depends on nothing else, so a change of weight moves
documents only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelval.llm.running import running_totals
from parcelval.session import cut_lineage

# region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No existing node changes its weight, so the new shard only takes documents
    and no document moves between old shards.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    rack = 1 + max(r for racks in tree.values() for r in racks)
    return {**tree, 1 + max(tree): {rack: {shard: weight}}}


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    """An exponential variate of rate ``weight``, fixed by the key and the node."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.lit(float(weight))


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    usable = {n: w for n, w in weights.items() if w > 0}
    if len(usable) == 1:
        return F.lit(next(iter(usable)))
    draws = [F.struct(_draw(key, level, n, w).alias("draw"), F.lit(n).alias("node")) for n, w in usable.items()]
    return F.least(*draws)["node"]


def _among(chosen: Column, options: dict[int, Column]) -> Column:
    result = F.lit(None).cast("int")
    for node, value in options.items():
        result = F.when(chosen == node, value).otherwise(result)
    return result


def place(df: DataFrame, key: str, tree: Tree, shard: str = "shard", region: str = "region",
          rack: str = "rack") -> DataFrame:
    """Add the region, rack and shard that ``key`` descends to.

    Equal keys share a shard; null is a key like any other. A node's weight is
    the sum of its shards' weights, and shards of weight 0 receive nothing.
    """
    k = F.col(key)
    racks = {r: {n: sum(s.values()) for n, s in inner.items()} for r, inner in tree.items()}
    leaves = {n: s for inner in tree.values() for n, s in inner.items() if sum(s.values()) > 0}
    regions = {r: sum(w.values()) for r, w in racks.items()}
    if not sum(regions.values()) > 0:
        raise ValueError("the tree has no shard with a weight above 0")
    return (df.withColumn(region, _winner(k, "region", regions))
            .withColumn(rack, _among(F.col(region), {r: _winner(k, "rack", w) for r, w in racks.items() if regions[r] > 0}))
            .withColumn(shard, _among(F.col(rack), {n: _winner(k, "shard", s) for n, s in leaves.items()})))


def shard_plan(docs: DataFrame, tree: Tree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every document goes: its shard, its slot there, and its shard after growth.

    Returns the key, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``region``,
    ``rack``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard once ``with_new_shard`` has been applied. A null
    text has no bytes; repeated rows each get a slot of their own; other columns
    of ``docs`` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(body).cast("long") + 1).alias("size"),
                       F.crc32(body).alias("text_crc32"))
    grown = place(rows, key, with_new_shard(tree), "grown_shard").drop("region", "rack")
    placed = place(grown, key, tree).withColumns({"_order": F.xxhash64(F.col(key), F.lit("slot")),
                                                  "_one": F.lit(1).cast("long")})
    return running_totals(cut_lineage(placed), "shard", "_order", "_one", "slot").drop("_order", "_one")
