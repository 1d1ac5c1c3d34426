"""Exact Shapley values of a forest with many features, along the paths of its trees.

What a tree would say from a set of features alone follows the splits on these
features and averages the branches of all others by their training weight.
Each leaf then adds its value times one factor per feature on its path: whether
the row keeps to the path there, or else the share of training rows that do.
Only the few features of one path meet in a leaf, so the exact values follow
from tables over their subsets, however many features the forest knows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from fleetlake.ml.shapley import Node, TreeScorer


@dataclass(frozen=True)
class Leaf:
    """A leaf's features with the range (``low``, ``high``] that leads to it, and what each pattern of kept ranges contributes."""

    features: tuple[int, ...]
    low: np.ndarray
    high: np.ndarray
    contributions: np.ndarray  # pattern by feature; bit i of a pattern is set if the row keeps to feature i's range
    base: float


def _contributions(value: float, shares: Sequence[float]) -> np.ndarray:
    """Shapley values of a leaf's features for every pattern of kept ranges."""
    d = len(shares)
    out = np.zeros((1 << d, d))
    for pattern in range(1 << d):
        keeps = [(pattern >> i) & 1 for i in range(d)]
        for i in range(d):
            others = [j for j in range(d) if j != i]
            for size in range(d):
                weight = math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d)
                for known in itertools.combinations(others, size):
                    out[pattern, i] += weight * math.prod(keeps[j] if j in known else shares[j] for j in others)
            out[pattern, i] *= value * (keeps[i] - shares[i])
    return out


def leaves(tree: Node, scale: float) -> Iterator[Leaf]:
    """All leaves of a tree, their values multiplied by ``scale``."""
    stack: list[tuple[Node, dict[int, tuple[float, float, float]]]] = [(tree, {})]
    while stack:
        node, path = stack.pop()
        if node.is_leaf:
            shares = [share for _, _, share in path.values()]
            value = node.value * scale
            low, high = (np.array([bounds[i] for bounds in path.values()]) for i in (0, 1))
            yield Leaf(tuple(path), low, high, _contributions(value, shares), value * math.prod(shares))
            continue
        low, high, share = path.get(node.feature, (-math.inf, math.inf, 1.0))
        for child, bounds in ((node.left, (low, min(high, node.threshold))), (node.right, (max(low, node.threshold), high))):
            stack.append((child, path | {node.feature: (*bounds, share * child.weight / node.weight)}))


def shapley_values(forest: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """Contribution of every feature (across) to the forest's score of every row (down)."""
    out = np.zeros(rows.shape)
    for leaf in forest:
        if leaf.features:
            columns = rows[:, leaf.features]
            pattern = ((columns > leaf.low) & (columns <= leaf.high)) @ (1 << np.arange(len(leaf.features)))
            out[:, leaf.features] += leaf.contributions[pattern]
    return out


def explain(rows: DataFrame, scorer: TreeScorer, features: str, carry: Sequence[str]) -> tuple[DataFrame, float]:
    """``carry`` and ``contributions`` (an array like ``features``) of every row, and the score without any feature."""
    forest = [leaf for tree, weight in zip(scorer.trees, scorer.weights, strict=True) for leaf in leaves(tree, weight)]
    kept = rows.select(*carry, features)

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(batch.num_columns - 1).flatten()).reshape(len(batch), len(scorer.features))
            found = shapley_values(forest, values)
            arrays = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(scorer.features)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], arrays], names=[*carry, "contributions"])

    schema = kept.drop(features).schema.add("contributions", ArrayType(DoubleType()))
    return kept.mapInArrow(contribute, schema), sum(leaf.base for leaf in forest)
