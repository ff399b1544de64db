"""Exact Jaccard self-join of documents over word shingles, by a token-group matrix.

Only a shingle that a second text holds can join two texts. Shingles are
dealt by hash to tasks that find the shared ones; a text with too few of them
has no partner and leaves. The rest are compared with one candidate leader each
and form groups. Each group keeps the union of its shingles. A text is then a
query against other groups: only where its overlap with a group's union could
reach the threshold is it compared, first with the group's most typical member
and, where that leaves the two apart, with the others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelval.llm.shingles import shingle_sets
from parcelval.session import cut_lineage

THRESHOLD_PERCENT = 75
RANGE_TOKENS = 4_000_000
# A shingle that so many texts of one slice share is known to be shared and needs no further counting.
CROWD = 32
MOST = 2 ** 31 - 1
SLICE_TEXTS = 2_000
GROUP_NODES = 64
# Bands of text lengths per doubling.
SIZE_BANDS = 16
LEADERS = 2
# Most leading hash bits that name a range: enough for 10^13 shingles.
MOST_BITS = 22


def _node(tokens: np.ndarray) -> int:
    """A 64-bit digest of a shingle set; texts with equal sets are one node."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Every row's id, number of distinct shingles and node (null for a text without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, SLICE_TEXTS):
                some = rows.slice(at, SLICE_TEXTS)
                sets = shingle_sets(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_node(s) if len(s) else None for s in sets], pa.int64())],
                    names=["id", "n_shingles", "node"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("body"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, node long")


def _segments(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start in sorted arrays, and where the last one ends."""
    changed = np.logical_or.reduce([np.diff(key) != 0 for key in keys])
    return np.flatnonzero(np.concatenate(([True], changed, [True]))) if len(keys[0]) else np.zeros(1, np.int64)


def _blob(key: int, tokens: np.ndarray, owners: np.ndarray, nodes: np.ndarray) -> tuple:
    """Tokens of one hash range with their nodes; the range gives a token's leading bits, 40 more are stored."""
    edges = _segments(owners)
    return (key, tokens.astype("<u4").tobytes(), (tokens >> np.uint64(32)).astype(np.uint8).tobytes(),
            np.diff(edges).astype("<u4").tobytes(), nodes[owners[edges[:-1]]].astype("<i8").tobytes())


def _deal(bits: int):
    """Cut texts into shingles and send these to the task of their hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No two slices share a salt: of a text in both, only the entry of one would be kept.
        salt = 1 + (TaskContext.get().partitionId() << 20)
        for rows in batches:
            for at in range(0, rows.num_rows, SLICE_TEXTS):
                sets = {_node(s): s for s in shingle_sets(rows.column(0).slice(at, SLICE_TEXTS).to_pylist()) if len(s)}
                if not sets:
                    continue
                nodes = np.fromiter(sets, np.int64, len(sets))
                tokens = np.concatenate(list(sets.values())) >> np.uint64(24 - bits)
                owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
                order = np.argsort(tokens, kind="stable")
                tokens, owners = tokens[order], owners[order]
                edges = _segments(tokens)
                crowds = np.diff(edges) >= CROWD
                marks = tokens[edges[:-1][crowds]]
                crowded = np.repeat(crowds, np.diff(edges))
                ranges = (tokens >> np.uint64(40)).astype(np.int64)
                order = np.lexsort((owners, crowded, ranges))
                tokens, owners, crowded, ranges = tokens[order], owners[order], crowded[order], ranges[order]
                edges = _segments(ranges, crowded)
                out = [_blob(((salt << bits) if crowded[i] else 0) + int(ranges[i]), tokens[i:k], owners[i:k], nodes)
                       for i, k in zip(edges[:-1], edges[1:])]
                # A holder that is no text makes the token count as crowded wherever else it occurs.
                edges = _segments(marks >> np.uint64(40))
                out += [_blob(int(marks[i] >> np.uint64(40)), marks[i:k], np.zeros(k - i, np.int64), np.array([0]))
                        for i, k in zip(edges[:-1], edges[1:])]
                salt += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), DEALT_TYPES)], names=DEALT)
    return run


DEALT = ["range", "low", "high", "sizes", "nodes"]
DEALT_TYPES = [pa.int64(), *[pa.binary()] * 4]
SHARED = ["bucket", "nodes", "tokens", "holders"]
SHARED_TYPES = [pa.int64(), *[pa.binary()] * 3]


def _find_shared(bits: int):
    """Of one range, the shingles that several nodes hold, with the number of holders, packed by buckets of nodes."""
    def run(table: pa.Table) -> pa.Table:
        columns = [b"".join(table.column(name).to_pylist()) for name in DEALT[1:]]
        low, high = np.frombuffer(columns[0], "<u4"), np.frombuffer(columns[1], np.uint8)
        sizes, nodes = np.frombuffer(columns[2], "<u4"), np.frombuffer(columns[3], "<i8")
        key = table.column("range")[0].as_py()
        top = (key & ((1 << bits) - 1)) << 40
        tokens = low.astype(np.int64) | (high.astype(np.int64) << 32) | top
        first = np.zeros(len(nodes), bool)
        first[np.unique(nodes, return_index=True)[1]] = True
        use = np.repeat(first | (nodes == 0), sizes)
        tokens, owners = tokens[use], np.repeat(nodes, sizes)[use]
        if key >> bits:
            holders = np.full(len(tokens), MOST)
        else:
            order = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[order], owners[order]
            edges = _segments(tokens)
            marked = np.logical_or.reduceat(owners == 0, edges[:-1]) if len(tokens) else np.zeros(0, bool)
            holders = np.repeat(np.where(marked, MOST, np.diff(edges)), np.diff(edges))
            shared = (holders > 1) & (owners != 0)
            tokens, owners, holders = tokens[shared], owners[shared], holders[shared]
        buckets = owners & ((1 << bits) - 1)
        order = np.argsort(buckets, kind="stable")
        tokens, owners, holders, buckets = tokens[order], owners[order], holders[order], buckets[order]
        edges = _segments(buckets)
        packed = [(int(buckets[i]), owners[i:k].astype("<i8").tobytes(), tokens[i:k].astype("<i8").tobytes(),
                   holders[i:k].astype("<i4").tobytes()) for i, k in zip(edges[:-1], edges[1:])]
        return pa.table([pa.array([row[i] for row in packed], kind) for i, kind in enumerate(SHARED_TYPES)], names=SHARED)
    return run


def _gather(table: pa.Table) -> pa.Table:
    """Every node of one bucket with its shared shingles from all ranges, rarest first."""
    nodes, tokens, holders = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                              for name, kind in zip(SHARED[1:], ("<i8", "<i8", "<i4")))
    order = np.lexsort((tokens, holders, nodes))
    nodes, tokens = nodes[order], tokens[order]
    # A text in several slices has its crowded shingles once from each.
    once = _segments(nodes, tokens)[:-1]
    nodes, tokens = nodes[once], tokens[once]
    edges = _segments(nodes)
    return pa.table({"node": pa.array(nodes[edges[:-1]], pa.int64()),
                     "tokens": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(tokens, pa.int64()))})


def joinable(docs: DataFrame, sizes: DataFrame, text: str) -> DataFrame:
    """The nodes that can have a partner: ``node``, ``n``, ``tokens`` (shared ones, rarest first) and ``prefix``.

    A node of n shingles shares all but n / 4 of them with any partner. Of its
    rarest n / 4 + 1 shingles one at least is therefore common to both, and the
    first common one lies in both prefixes. Unshared shingles are the rarest.
    """
    total = sizes.agg(F.sum("n")).first()[0] or 0
    bits = min(MOST_BITS, max(2, math.ceil(math.log2(max(1, total) / RANGE_TOKENS))))
    dealt = docs.select(F.col(text).cast("string").alias("body")).mapInArrow(
        _deal(bits), "range long, low binary, high binary, sizes binary, nodes binary")
    shared = dealt.groupBy("range").applyInArrow(_find_shared(bits), "bucket long, nodes binary, tokens binary, holders binary")
    gathered = shared.groupBy("bucket").applyInArrow(_gather, "node long, tokens array<long>").join(sizes, "node")
    spare = F.floor(F.col("n") * (100 - THRESHOLD_PERCENT) / 100) - (F.col("n") - F.size("tokens"))
    return (gathered.withColumn("spare", spare.cast("int")).where("spare >= 0")
            .select("node", "n", "tokens", (F.col("spare") + 1).alias("prefix")))


def _similar(a: Column, b: Column, n_a: Column, n_b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= THRESHOLD_PERCENT * (n_a + n_b - common)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs (``a``, ``b``) of nodes that are similar enough to link."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("tokens_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(F.col("tokens_a"), F.col("tokens_b"), F.col("n_a"), F.col("n_b"))).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it reaches (``node``, ``part``)."""
    both = cut_lineage(links.select(F.col("a").alias("node"), F.col("b").alias("next"))
                       .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("next"))).distinct())
    parts = cut_lineage(both.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("part")))
    while True:
        seen = (both.join(parts.select(F.col("node").alias("next"), "part"), "next")
                .groupBy("node").agg(F.min("part").alias("low")))
        lower = parts.join(seen, "node").select("node", "part", F.least("part", "low").alias("new"))
        jumps = parts.select(F.col("node").alias("new"), F.col("part").alias("further"))
        moved = cut_lineage(lower.join(jumps, "new", "left")
                            .select("node", F.col("part").alias("old"), F.least("new", "further").alias("part")))
        parts = moved.select("node", "part")
        if moved.where("old != part").isEmpty():
            return parts


def join_parts(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` after more links: of all links between two parts only one is followed."""
    named = links
    for side in ("a", "b"):
        named = named.join(parts.select(F.col("node").alias(side), F.col("part").alias(f"part_{side}")), side, "left")
    ends = [F.coalesce(f"part_{side}", side) for side in ("a", "b")]
    between = named.where(ends[0] != ends[1]).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    joined = components(cut_lineage(between))
    moved = parts.join(joined.select(F.col("node").alias("part"), F.col("part").alias("new")), "part", "left")
    return cut_lineage(moved.select("node", F.coalesce("new", "part").alias("part"))
                       .unionByName(joined.join(parts, "node", "left_anti")))


def follow_leaders(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """The parts (``node``, ``part``) made by comparing nodes with leaders.

    ``entries`` has a row per node and prefix shingle. In every round all nodes
    draw a number and each shingle names the holder with the lowest as leader,
    so the shingles of near copies name the same one. A node is compared with
    the ``LEADERS`` that most of its shingles name among those it isn't connected
    with. Rounds end once fewer than a tenth of the nodes asked find a link.
    """
    parts, turn = None, 0
    while True:
        placed = entries if parts is None else entries.join(parts, "node", "left")
        placed = placed.withColumn("part", F.col("node") if parts is None else F.coalesce("part", "node"))
        drawn = F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("leader"),
                         F.col("part").alias("led"))
        leaders = (placed.groupBy("token").agg(F.min(drawn).alias("first"), F.min("part").alias("low"), F.max("part").alias("high"))
                   .where("low != high").select("token", "first.leader", "first.led"))
        votes = (placed.join(leaders, "token").where("part != led")
                 .groupBy("node", "leader").agg(F.count("*").alias("votes")))
        ranked = votes.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("votes", "leader")), False).alias("ranked"))
        asked = cut_lineage(ranked.select(F.col("node").alias("a"), F.explode(F.slice("ranked", 1, LEADERS)["leader"]).alias("b")))
        found = cut_lineage(compare(asked, sets))
        parts = components(found) if parts is None else join_parts(parts, found)
        turn += 1
        if found.select("a").distinct().count() * 10 <= asked.select("a").distinct().count():
            return parts


def connected_nodes(sets: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it reaches (``node``, ``part``).

    ``sets`` is a written table as ``joinable`` gives it. Members of a part
    aren't compared with each other once they are connected. A part is stored
    as groups of about ``GROUP_NODES`` nodes, so a union has a bounded size.
    """
    entries = cut_lineage(sets.select("node", "n", F.size("tokens").alias("shared"), F.posexplode(
        F.slice("tokens", F.lit(1), F.col("prefix"))).alias("place", "token"))
        .select("node", "n", "token", (F.col("shared") - F.col("place")).alias("left")))
    parts = follow_leaders(entries, sets)
    named = sets.select("node").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    sized = named.join(named.groupBy("part").agg(F.count("*").alias("members")), "part").join(sets.select("node", "n"), "node")
    # Texts of a large part are grouped by length, so that the shortest of a group tells much about the others.
    banded = sized.withColumn("band", F.when(F.col("members") > GROUP_NODES, F.floor(F.log2("n") * SIZE_BANDS)).otherwise(0))
    filled = banded.groupBy("part", "band").agg(F.ceil(F.count("*") / GROUP_NODES).alias("blocks"))
    grouped = cut_lineage(banded.join(filled, ["part", "band"]).select(
        "node", "n", "part", "members", F.xxhash64("part", "band", F.pmod(F.xxhash64("node"), "blocks")).alias("group")))
    placed = entries.join(grouped.drop("n"), "node")
    contested = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    placed = cut_lineage(placed.join(contested.select("token"), "token"))
    columns = placed.groupBy("token", "group", "part", "members").agg(F.max("left").alias("left"), F.min("n").alias("n"))
    # Of two parts the smaller one asks; ties by name. Two texts have no more in common than either
    # has left from their first common shingle on, so a late one can't be the first of a similar pair.
    asks = ((F.struct("q.members", "q.part") < F.struct("g.members", "g.part"))
            & ((100 + THRESHOLD_PERCENT) * F.least("q.left", "g.left") >= THRESHOLD_PERCENT * (F.col("q.n") + F.col("g.n"))))
    queries = cut_lineage(placed.alias("q").join(columns.alias("g"), (F.col("q.token") == F.col("g.token")) & asks)
                          .select("q.node", "g.group").distinct())
    unions = (sets.join(grouped.drop("n"), "node").join(queries.select("group").distinct(), "group", "left_semi")
              .groupBy("group").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union"), F.min("n").alias("least"),
                                    F.max_by("node", F.struct(F.size("tokens") / F.col("n"), "node")).alias("typical")))
    overlap = F.size(F.array_intersect("tokens", "union"))
    opened = cut_lineage(queries.join(sets.select("node", "n", "tokens"), "node").join(unions, "group")
                         .where((100 * overlap >= THRESHOLD_PERCENT * F.col("n"))
                                & ((100 + THRESHOLD_PERCENT) * overlap >= THRESHOLD_PERCENT * (F.col("n") + F.col("least"))))
                         .select("node", "n", "group", "typical"))
    others = grouped.select("group", F.col("node").alias("b"), F.col("n").alias("n_b"))
    close = 100 * F.least("n", "n_b") >= THRESHOLD_PERCENT * F.greatest("n", "n_b")
    parts = join_parts(parts, cut_lineage(compare(opened.select(F.col("node").alias("a"), F.col("typical").alias("b")), sets)))
    # A part may have grown, but a group always lies in one part.
    for side in ("node", "typical"):
        named = parts.select(F.col("node").alias(side), F.col("part").alias(f"part_{side}"))
        opened = opened.join(named, side, "left").withColumn(f"part_{side}", F.coalesce(f"part_{side}", side))
    apart = opened.where("part_node != part_typical")
    pairs = apart.join(others, "group").where(close & (F.col("b") != F.col("typical"))).select(F.col("node").alias("a"), "b")
    return join_parts(parts, cut_lineage(compare(pairs, sets)))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id with ``n_shingles`` and ``component_id``.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of at least 75%; ``component_id`` is the smallest id reachable
    over links. A text without words links with nothing and is its own
    component. Repeated rows and equal texts share a component.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text))
    nodes = cut_lineage(marked.where("node IS NOT NULL").groupBy("node").agg(
        F.first("n_shingles").alias("n"), F.min("id").alias("first_id")))
    sets = cut_lineage(joinable(docs, nodes.select("node", "n"), text))
    parts = connected_nodes(sets)
    placed = nodes.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    lowest = placed.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(placed.join(lowest, "part").select("node", "component_id"))
    return (marked.join(named, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of every component of similar texts, the one with the smallest id.

    Rows are told apart by id and text; of rows that agree in both, one stays.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("text"))
    grouped = similar_groups(docs.select(key.alias("key"), F.col(text).alias("body")), "key", "body")
    stay = grouped.where("key = component_id").select(F.col("key")["id"].alias("id"), F.col("key")["text"].alias("hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    same = (F.col("rows.hash") == F.col("stay.hash")) & F.col("rows.id").eqNullSafe(F.col("stay.id"))
    kept = rows.alias("rows").join(stay.alias("stay"), same, "left_semi")
    return kept.groupBy("hash", "id").agg(F.first("doc").alias("doc")).select("doc.*")
