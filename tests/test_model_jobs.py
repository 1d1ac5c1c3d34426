"""Fault-model jobs: exact checks of the rule-based ones, laws of the forest ones."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from fleetlake.ml import jobs
from fleetlake.ml import shapley
from tests.oracle import assert_same_rows

CASES = [
    (jobs.train_test_split, jobs.TRAIN_TEST_SPLIT_SQL),
    (jobs.accuracy, jobs.ACCURACY_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    (jobs.shapley_values, jobs.SHAPLEY_VALUES_SQL),
    (jobs.shapley_summary, jobs.SHAPLEY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_jobs_match_reference_sql(spark, tables_dir, job, query):
    assert_same_rows(job(spark, tables_dir), tables_dir, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_jobs_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def _brute_force_shapley(f, x, background):
    d = len(x)
    def v(s):
        return sum(f([x[i] if i in s else b[i] for i in range(d)]) for b in background) / len(background)
    phi = []
    for i in range(d):
        total = 0.0
        others = [j for j in range(d) if j != i]
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                total += w * (v(set(s) | {i}) - v(set(s)))
        phi.append(total)
    return phi, v(set())


def test_compiled_shapley_equals_brute_force(spark):
    # A small made-up tree over three features, with a background of five rows.
    tree = shapley.Node(
        feature=0, threshold=1.0,
        left=shapley.Node(feature=1, threshold=0.5, left=shapley.Node(value=0.1), right=shapley.Node(value=0.7)),
        right=shapley.Node(feature=2, threshold=2.0, left=shapley.Node(value=0.4), right=shapley.Node(value=0.9)),
    )
    scorer = shapley.TreeScorer(("a", "b", "c"), (tree,), (1.0,))
    background = [(0.5, 0.2, 1.0), (1.5, 0.9, 3.0), (0.9, 0.7, 2.5), (2.0, 0.1, 0.5), (1.0, 0.5, 2.0)]
    rows = [(0, 0.3, 0.8, 2.5), (1, 1.2, 0.4, 1.0), (2, 1.0, 0.5, 2.0), (3, -5.0, 9.0, 7.0)]

    def f(x):
        node = tree
        while not node.is_leaf:
            node = node.left if x[node.feature] <= node.threshold else node.right
        return node.value

    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    got = {(r.id, r.feature): (r.contribution, r.base_value) for r in shapley.explain(df, scorer, background, ["id"]).collect()}
    for rid, *x in rows:
        phi, base = _brute_force_shapley(f, x, background)
        for name, p in zip("abc", phi):
            assert got[(rid, name)][0] == pytest.approx(p, abs=1e-12)
            assert got[(rid, name)][1] == pytest.approx(base, abs=1e-12)


def test_forest_jobs_obey_their_laws(spark, tables_dir):
    run = jobs.train_fault_model(spark, tables_dir).first()
    assert run.num_trees == 10 and run.seed == 42 and run.label == "fault_code"
    assert list(run.features) == ["temperature", "vibration", "power_draw"]
    test = jobs.model_frame(spark, tables_dir).where(F.col("split") == "test")
    majority = test.groupBy("fault_code").count().agg(F.max("count")).first()[0] / run.n_test
    assert run.accuracy >= 0.92 and run.accuracy > majority

    preds = jobs.predict_faults(spark, tables_dir).collect()
    assert len(preds) == run.n_test
    for p in preds:
        assert abs(sum(p.probability) - 1.0) < 1e-9
        assert all(0.0 <= q <= 1.0 for q in p.probability)
        assert p.prediction == max(range(3), key=lambda c: (p.probability[c], -c))

    report = {r["class"]: r for r in jobs.evaluate_fault_model(spark, tables_dir).collect()}
    assert report["weighted avg"]["recall"] == pytest.approx(run.accuracy, abs=1e-12)

    imp = {r.feature: r.importance for r in jobs.feature_importances(spark, tables_dir).collect()}
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert all(0.0 <= v <= 1.0 for v in imp.values())

    scores = {(p.source_file, p.record_no): p.probability[2] for p in preds}
    contrib = jobs.explain_fault_model(spark, tables_dir).collect()
    totals: dict = {}
    for c in contrib:
        key = (c.source_file, c.record_no)
        totals[key] = totals.get(key, c.base_value) + c.contribution
        if imp[c.feature] == 0.0:
            assert c.contribution == pytest.approx(0.0, abs=1e-12)
    assert set(totals) == set(scores)
    for key, total in totals.items():
        assert total == pytest.approx(scores[key], abs=1e-9)


def test_model_log_lists_runs_with_the_usual_settings(spark, tables_dir):
    runs = jobs.model_log(spark, tables_dir)
    assert runs.columns == ["run_id", "model_path", "features", "label", "num_trees", "accuracy"]
    rows = runs.collect()
    assert len({r.run_id for r in rows}) == len(rows) >= 1
    assert {r.num_trees for r in rows} == {jobs.NUM_TREES}


def test_every_training_returns_its_own_run(spark, small_dir):
    runs = [jobs.train_fault_model(spark, small_dir).collect() for _ in range(2)]
    assert [len(r) for r in runs] == [1, 1] and runs[0][0].run_id != runs[1][0].run_id


def test_scoring_and_scored_heatmap(spark, tables_dir):
    scored = jobs.score_telemetry_gold(spark, tables_dir)
    assert scored.columns == ["unit_id", "timestamp", "temperature", "vibration", "power_draw",
                              "fault_code", "prediction", "probability"]
    bad = scored.where(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9).count()
    assert bad == 0
    heat = jobs.scored_fault_heatmap(spark, tables_dir)
    assert heat.where((F.col("n_critical") > F.col("n_faults")) | (F.col("n_faults") > F.col("n_readings"))).count() == 0
    assert heat.agg(F.sum("n_readings")).first()[0] == scored.where(
        F.col("unit_id").isNotNull() & F.col("timestamp").isNotNull()).count()


def test_assemble_features_matches_reference_sql(spark, tables_dir):
    assert_same_rows(jobs.assemble_features(spark, tables_dir), tables_dir, jobs.ASSEMBLE_FEATURES_SQL)


def test_drift_report_covers_every_dated_held_out_row(spark, tables_dir):
    drift = jobs.fault_model_drift(spark, tables_dir).collect()
    held_out = jobs.model_frame(spark, tables_dir).where(F.col("split") == "test")
    dated = held_out.where(F.col("source_file").contains("landing/")).count()
    assert sum(r.n_rows for r in drift) == dated
    for r in drift:
        assert 0.0 <= r.accuracy <= 1.0
        assert 0.0 <= r.predicted_fault_share <= 1.0 and 0.0 <= r.labelled_fault_share <= 1.0


def test_explanations_leave_the_session_as_it_was(spark, small_dir):
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    jobs.shapley_values(spark, small_dir)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before
