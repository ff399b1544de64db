"""Exact Shapley values of a boosted-tree model's predictions.

With only some features known, a tree's value follows the known features and
averages both branches at a split on an unknown one, weighted by the training
rows that reached them. A leaf then counts with a product of one factor per
feature on its path: known, 1 or 0 by whether the row meets the path's
conditions on it; unknown, the share of rows that go on. So what a leaf gives
each feature depends only on which of the path's features meet their
conditions. These few cases are worked out once per leaf, and rows look theirs up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelval.operators.model import assembled_names, gbt_stage

# Rows explained at once by one task.
BATCH_ROWS = 4096


@dataclass
class Leaf:
    """A leaf's value; per feature on its path the open-closed range that leads here and the share of rows that go on."""
    value: float
    ranges: dict[int, tuple[float, float]] = field(default_factory=dict)
    shares: dict[int, float] = field(default_factory=dict)

    def base(self) -> float:
        """What the leaf adds to a prediction with no feature known."""
        return self.value * math.prod(self.shares.values())

    def cases(self) -> np.ndarray:
        """Contributions by case and feature; bit i of a case says that the path's i-th feature meets its range."""
        shares = list(self.shares.values())
        n = len(shares)
        met = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
        weights = np.array([math.factorial(s) * math.factorial(n - s - 1) / math.factorial(n) for s in range(n)])
        out = np.empty((1 << n, n))
        for i in range(n):
            # Column s sums the products over all choices of s known features among the others.
            sums = np.zeros((1 << n, n))
            sums[:, 0] = 1
            for j in range(n):
                if j != i:
                    known = sums[:, :-1] * met[:, j, None]
                    sums *= shares[j]
                    sums[:, 1:] += known
            out[:, i] = self.value * (sums @ weights) * (met[:, i] - shares[i])
        return out


def leaf_rows(model: PipelineModel, train: DataFrame) -> dict[tuple[int, int], int]:
    """Rows of ``train`` by tree and leaf, leaves numbered from the left; as large as the model."""
    trees = gbt_stage(model)
    marked = PipelineModel(stages=[*model.stages[:-1], trees.copy({trees.leafCol: "_leaves"})]).transform(train)
    counts = marked.select(F.posexplode(vector_to_array("_leaves")).alias("tree", "leaf")).groupBy("tree", "leaf").count()
    return {(r["tree"], int(r["leaf"])): r["count"] for r in counts.collect()}


def model_leaves(model: PipelineModel, rows: dict[tuple[int, int], int]) -> list[Leaf]:
    """All leaves of the model, with ``rows`` as ``leaf_rows`` gives them. A node without rows splits evenly."""
    def walk(node, reached: Iterator[int], weight: float) -> tuple[int, list[Leaf]]:
        if node.subtreeDepth() == 0:
            return next(reached), [Leaf(weight * node.prediction())]
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        left, right = walk(node.leftChild(), reached, weight), walk(node.rightChild(), reached, weight)
        total = left[0] + right[0]
        for (count, leaves), (low, high) in ((left, (-math.inf, threshold)), (right, (threshold, math.inf))):
            for leaf in leaves:
                known = leaf.ranges.get(feature, (-math.inf, math.inf))
                leaf.ranges[feature] = (max(low, known[0]), min(high, known[1]))
                leaf.shares[feature] = leaf.shares.get(feature, 1.0) * (count / total if total else 0.5)
        return total, left[1] + right[1]

    trees, found = gbt_stage(model), []
    for i, (tree, weight) in enumerate(zip(trees.trees, trees.treeWeights)):
        root = tree._java_obj.rootNode()
        found += walk(root, (rows.get((i, leaf), 0) for leaf in range(tree.numNodes)), weight)[1]
    return found


def explain_rows(model: PipelineModel, train: DataFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``rows`` with ``score``, ``base_value`` and ``contributions`` by feature name.

    ``train`` has the rows that ``model`` was fitted on. The base value and a
    row's contributions add up to its score.
    """
    leaves = model_leaves(model, leaf_rows(model, train))
    names = assembled_names(model)
    base = math.fsum(leaf.base() for leaf in leaves)
    tables = [(list(leaf.ranges.items()), np.ascontiguousarray(leaf.cases().T)) for leaf in leaves if leaf.ranges]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                some = whole.slice(at, BATCH_ROWS)
                values = some.column("_features").flatten().to_numpy().reshape(some.num_rows, len(names)).T.copy()
                given = np.zeros_like(values)
                for ranges, cases in tables:
                    case = np.zeros(some.num_rows, np.int64)
                    for bit, (feature, (low, high)) in enumerate(ranges):
                        case |= ((values[feature] > low) & (values[feature] <= high)).astype(np.int64) << bit
                    for (feature, _), by_case in zip(ranges, cases):
                        given[feature] += by_case[case]
                ends = np.arange(0, given.size + 1, len(names), dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(given.T.ravel()))
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], lists], names=[*keep, "score", "_given"])

    scored = model.transform(rows).select(*keep, F.col("prediction").alias("score"), vector_to_array("features").alias("_features"))
    schema = T.StructType([*scored.schema.fields[:-1], T.StructField("_given", T.ArrayType(T.DoubleType()))])
    return scored.mapInArrow(run, schema).select(
        *keep, "score", F.lit(base).alias("base_value"),
        F.map_from_arrays(F.array(*map(F.lit, names)), "_given").alias("contributions"))
