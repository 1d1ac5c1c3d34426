"""Forecasts, their explanations, promoted models and calibrated probabilities."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from fleetlake.ml import forecast, tree_paths
from fleetlake.ml.shapley import Node


def random_tree(rng, depth, weight, features):
    if depth == 0 or rng.random() < 0.2:
        return Node(value=rng.random(), weight=weight)
    left = rng.uniform(0.1, 0.9) * weight
    children = [random_tree(rng, depth - 1, w, features) for w in (left, weight - left)]
    return Node(feature=rng.randrange(features), threshold=rng.random(), left=children[0], right=children[1], weight=weight)


def score(node, x, known):
    """What the tree says from the known features; other splits are averaged by weight."""
    if node.is_leaf:
        return node.value
    if node.feature in known:
        return score(node.left if x[node.feature] <= node.threshold else node.right, x, known)
    return sum(child.weight / node.weight * score(child, x, known) for child in (node.left, node.right))


def test_path_values_equal_brute_force():
    rng, d = random.Random(3), 5
    for _ in range(20):
        trees = [random_tree(rng, 4, 100.0, d) for _ in range(3)]
        x = [rng.random() for _ in range(d)]
        x[0] = trees[0].threshold if not trees[0].is_leaf else x[0]  # a value on the threshold goes left
        leaves = [leaf for tree in trees for leaf in tree_paths.leaves(tree, 1 / 3)]
        found = tree_paths.shapley_values(leaves, np.array([x]))[0]

        def value(known, trees=trees, x=x):
            return sum(score(tree, x, known) for tree in trees) / 3

        assert sum(leaf.base for leaf in leaves) == pytest.approx(value(set()))
        for i in range(d):
            others = [j for j in range(d) if j != i]
            exact = sum(
                math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) * (value({*s, i}) - value(set(s)))
                for k in range(d)
                for s in itertools.combinations(others, k)
            )
            assert found[i] == pytest.approx(exact, abs=1e-12)


def test_history_sees_no_later_reading(spark):
    start = dt.datetime(2026, 3, 5)
    # Made-up readings in hours 0, 1, 2 and 5, critical in 2, with odd measures.
    rows = [(" tu_1", start, 10.0, 1.0, None), ("TU_1", start, 30.0, float("nan"), None), ("TU_1", start + dt.timedelta(hours=1), 50.0, None, None),
            ("TU_1", start + dt.timedelta(hours=2), 95.0, 1.0, None), ("TU_1", start + dt.timedelta(hours=5), 20.0, 1.0, 7.0), (None, start, 99.0, 99.0, 1.0)]
    telemetry = spark.createDataFrame(rows, "unit_id string, timestamp timestamp, temperature double, vibration double, power_draw double")
    found = {r.hour.hour: r for r in forecast.hourly_history(telemetry).collect()}
    assert {h: r[forecast.LABEL] for h, r in found.items()} == {0: False, 1: True, 2: None, 5: None}
    assert (found[0].temperature_mean_1h, found[0].temperature_max_24h, found[0].power_draw_max_24h) == (20.0, 30.0, None)
    assert found[1].temperature_mean_3h == 30.0 and found[5].temperature_mean_3h == 20.0 and found[5].temperature_max_6h == 95.0
    assert found[1].vibration_mean_1h is None and found[1].vibration_mean_3h == 1.0


def test_forecasts_tell_hours_apart_and_are_explained_exactly(spark, tables_dir):
    rows = forecast.forecast_faults(spark, tables_dir).toPandas()
    assert not rows.duplicated(["unit_id", "hour"]).any() and rows.hour.min() >= dt.datetime(2026, 3, 13)
    known = rows[rows.actual.notna()]
    hit = known.actual.astype(bool)
    ranks = known.probability.rank()
    area = (ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert area >= 0.65
    explained = forecast.explain_forecasts(spark, tables_dir).toPandas()
    assert len(explained) == 30 * len(rows) and explained.base_value.nunique() == 1
    sums = explained.groupby(["unit_id", "hour"]).agg(given=("contribution", "sum"), base=("base_value", "first"), probability=("probability", "first"))
    assert (sums.given + sums.base - sums.probability).abs().max() < 1e-9
