"""Exact interventional Shapley values for tree-based scorers, as Spark expressions.

For a scorer ``f`` over ``d`` features and a background set ``B``, the value
of a feature subset ``S`` for row ``x`` is

    v(S) = mean over b in B of f(x with the features outside S taken from b)

and feature ``i`` receives  sum over S without i of |S|!(d-|S|-1)!/d! (v(S+i) - v(S))
(Lundberg and Lee, NeurIPS 2017).

For a tree, ``f(x_S, b)`` reaches a leaf exactly when ``x`` satisfies the
path's conditions on features in ``S`` and ``b`` satisfies those on the other
features.  So ``v(S)`` is a sum over leaves of the leaf value times the share
of background rows consistent with the path - a constant known when the
explanation is planned - gated by conditions on ``x`` alone.  Hence, within
one cell of the grid that a tree's split thresholds cut the feature space
into, every ``v(S)`` and so every contribution is constant.  Shapley values
are linear in the scorer, so a forest's contributions are the weighted sums
of its trees'.

The explanation therefore precomputes, on the driver and from the model and
the background only, one small table per tree and feature (cell to
contribution), and evaluates per row: the cell index of each tree (a few
threshold comparisons) and one table lookup per tree and feature.  No join
with the background, no Python per row, and code small enough to stay in
whole-stage code generation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2^d subsets are compiled; beyond this many features use sampling instead.
MAX_FEATURES = 10


@dataclass(frozen=True)
class Node:
    """A binary tree node: a split ``x[feature] <= threshold`` goes left, or a leaf value."""

    value: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    left: Node | None = None
    right: Node | None = None
    #: Training rows that reached the node.
    weight: float = 0.0

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass(frozen=True)
class TreeScorer:
    """A weighted sum of trees over the named features."""

    features: tuple[str, ...]
    trees: tuple[Node, ...]
    weights: tuple[float, ...]


def threshold_scorer(limits: dict[str, float], features: Sequence[str]) -> TreeScorer:
    """Scorer that is 1 when any named feature exceeds its limit, else 0.

    The critical-fault rule (temperature > 90 or vibration > 80) is such a
    scorer; it is expressed as a single tree.
    """
    index = {f: i for i, f in enumerate(features)}
    node = Node(value=0.0)
    for name, limit in reversed(list(limits.items())):
        node = Node(feature=index[name], threshold=float(limit), left=node, right=Node(value=1.0))
    return TreeScorer(tuple(features), (node,), (1.0,))


def forest_scorer(
    spark: SparkSession, forest_path: str, features: Sequence[str], target_class: int | None = None
) -> TreeScorer:
    """Probability of ``target_class`` under a saved random-forest classifier.

    Reads the forest's saved node table (one row per node; its size is bounded
    by the model, not the data) and rebuilds the trees.  A leaf's value is its
    share of ``target_class`` among the training counts at the leaf, or its
    prediction in a regression forest (no ``target_class``); the forest
    averages its trees.
    """
    rows = spark.read.parquet(f"{forest_path}/data").select("treeID", "nodeData").collect()
    by_tree: dict[int, dict[int, object]] = {}
    for r in rows:
        by_tree.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData

    def build(nodes: dict[int, object], node_id: int) -> Node:
        n = nodes[node_id]
        stats = list(n.impurityStats)
        if target_class is None:
            total, value = stats[0], n.prediction  # a regression node's statistics start with its number of rows
        else:
            total = sum(stats)
            value = stats[target_class] / total if total > 0 and target_class < len(stats) else 0.0
        if n.leftChild < 0:
            return Node(value=value, weight=total)
        return Node(
            weight=total,
            feature=n.split.featureIndex,
            threshold=float(n.split.leftCategoriesOrThreshold[0]),
            left=build(nodes, n.leftChild),
            right=build(nodes, n.rightChild),
        )

    trees = []
    for tree_id in sorted(by_tree):
        nodes = by_tree[tree_id]
        children = {c for n in nodes.values() for c in (n.leftChild, n.rightChild) if c >= 0}
        root = min(i for i in nodes if i not in children)
        trees.append(build(nodes, root))
    weight = 1.0 / len(trees)
    return TreeScorer(tuple(features), tuple(trees), tuple(weight for _ in trees))


def _thresholds(tree: Node, d: int) -> list[list[float]]:
    """Sorted distinct split thresholds of each feature in one tree."""
    found: list[set[float]] = [set() for _ in range(d)]
    stack = [tree]
    while stack:
        node = stack.pop()
        if not node.is_leaf:
            found[node.feature].add(node.threshold)
            stack += [node.left, node.right]
    return [sorted(f) for f in found]


def _bins(values: np.ndarray, thresholds: list[float]) -> np.ndarray:
    """Bin of each value: how many thresholds it exceeds (so x <= t_k iff bin <= k)."""
    return (values[:, None] > np.asarray(thresholds, dtype=float)[None, :]).sum(axis=1)


def _subset_table(
    tree: Node,
    subset: tuple[int, ...],
    thresholds: list[list[float]],
    background_bins: list[np.ndarray],
) -> np.ndarray:
    """v_tree(S) for every combination of bins of the features in ``subset``.

    A split on a feature in ``subset`` follows the combination's bin; a split
    on any other feature divides the background rows still consistent with
    the path.  Entries are laid out row-major over ``subset``'s bins.
    """
    index = {f: {t: k for k, t in enumerate(thresholds[f])} for f in range(len(thresholds))}
    n_background = len(background_bins[0]) if background_bins else 0
    everyone = np.ones(n_background, dtype=bool)

    def value(node: Node, chosen: dict[int, int], reach: np.ndarray) -> float:
        if node.is_leaf:
            return node.value * reach.sum() / n_background if node.value else 0.0
        k = index[node.feature][node.threshold]
        if node.feature in chosen:
            nxt = node.left if chosen[node.feature] <= k else node.right
            return value(nxt, chosen, reach)
        goes_left = background_bins[node.feature] <= k
        out = 0.0
        if (reach & goes_left).any():
            out += value(node.left, chosen, reach & goes_left)
        if (reach & ~goes_left).any():
            out += value(node.right, chosen, reach & ~goes_left)
        return out

    sizes = [len(thresholds[f]) + 1 for f in subset]
    table = np.zeros(int(np.prod(sizes)) if sizes else 1)
    for flat, combo in enumerate(itertools.product(*[range(n) for n in sizes])):
        table[flat] = value(tree, dict(zip(subset, combo)), everyone)
    return table


def _shapley_weight(size: int, d: int) -> float:
    return math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d)


def tree_tables(
    tree: Node, d: int, background: np.ndarray
) -> tuple[list[list[float]], list[np.ndarray], float]:
    """Per-cell contributions of one tree, and its base value.

    The tree's thresholds cut the feature space into a grid of cells (row
    major over features); within a cell every ``v(S)`` is constant.  Returns
    the thresholds per feature, one flattened grid of contributions per
    feature, and ``v(empty)``.  The sum of the contributions and the base
    value in a cell is the tree's leaf value there.
    """
    thresholds = _thresholds(tree, d)
    bg_bins = [_bins(background[:, f], thresholds[f]) for f in range(d)]
    sizes = [len(thresholds[f]) + 1 for f in range(d)]
    grids: dict[frozenset[int], np.ndarray] = {}
    for size in range(d + 1):
        for subset in itertools.combinations(range(d), size):
            table = _subset_table(tree, subset, thresholds, bg_bins)
            shape = [sizes[f] if f in subset else 1 for f in range(d)]
            grids[frozenset(subset)] = np.broadcast_to(table.reshape(shape), sizes)
    contributions = []
    for i in range(d):
        others = [j for j in range(d) if j != i]
        phi = np.zeros(sizes)
        for size in range(d):
            for subset in itertools.combinations(others, size):
                s = frozenset(subset)
                phi = phi + _shapley_weight(size, d) * (grids[s | {i}] - grids[s])
        contributions.append(phi.reshape(-1))
    return thresholds, contributions, float(grids[frozenset()].reshape(-1)[0])


def compile_scorer(
    scorer: TreeScorer, background: list[tuple[float, ...]]
) -> tuple[dict[str, Column], list[Column], float]:
    """Cell columns, per-feature contribution expressions over them, and the base value.

    Shapley values are linear in the scorer, so the forest's contributions
    are the weighted sums of its trees'.  For each tree a row needs one cell
    index (a few threshold comparisons) and one lookup per feature in a
    constant table computed here from the model and the background; the
    tables are bounded by the model's size, not by the data.
    """
    d = len(scorer.features)
    if d > MAX_FEATURES:
        raise ValueError(f"exact Shapley values need at most {MAX_FEATURES} features, got {d}")
    if not background:
        raise ValueError("the background set is empty")
    data = np.asarray(background, dtype=float)
    cols = [F.col(f"`{f}`") for f in scorer.features]
    cells: dict[str, Column] = {}
    contributions = [F.lit(0.0) for _ in range(d)]
    base = 0.0
    for t, (tree, weight) in enumerate(zip(scorer.trees, scorer.weights)):
        thresholds, tables, tree_base = tree_tables(tree, d, data)
        base += weight * tree_base
        cell = F.lit(0)
        for f in range(d):
            if thresholds[f]:
                bin_f = sum(
                    ((cols[f] > F.lit(x)).cast("int") for x in thresholds[f][1:]),
                    (cols[f] > F.lit(thresholds[f][0])).cast("int"),
                )
                cell = cell * F.lit(len(thresholds[f]) + 1) + bin_f
        name = f"_cell{t}"
        cells[name] = cell
        for i, table in enumerate(tables):
            if not table.any():
                continue
            lookup = F.array(*[F.lit(float(v)) for v in table])
            contributions[i] = contributions[i] + F.lit(weight) * F.element_at(lookup, F.col(name) + F.lit(1))
    return cells, contributions, base


def explain(
    rows: DataFrame, scorer: TreeScorer, background: list[tuple[float, ...]], key: Sequence[str]
) -> DataFrame:
    """One row per explained row and feature: ``key``, feature, contribution, base_value."""
    cells, contributions, base = compile_scorer(scorer, background)
    located = rows.select(*key, *[c.alias(n) for n, c in cells.items()])
    per_feature = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), c.cast("double").alias("contribution"))
            for f, c in zip(scorer.features, contributions)
        ]
    )
    wide = located.select(*key, per_feature.alias("_phi"))
    return wide.select(*key, F.inline("_phi"), F.lit(base).alias("base_value"))


def summarize(contributions: DataFrame) -> DataFrame:
    """Features ranked by mean absolute contribution (ties by name).

    The ranking window runs over the per-feature aggregate - one row per
    feature - so it is cheap however many rows were explained.
    """
    per_feature = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    order = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return per_feature.withColumn("rank", F.row_number().over(order).cast("int"))
