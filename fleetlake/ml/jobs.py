"""Fault-model jobs: split, evaluation, training, logging, scoring and explanation.

Model rows are the silver telemetry rows of the latest file versions that
carry a label and complete features, keyed by ``(source_file, record_no)``;
the keyed split puts md5 buckets 0-79 in train and 80-99 in test.

Rule-based jobs (``accuracy``, ``classification_report``, ``shapley_values``,
``shapley_summary``) use the threshold label as the prediction, which makes
them exactly checkable; the model jobs use the random forest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import jit_sized_codegen, use_utc
from fleetlake.functions.labels import CRITICAL_LIMITS, fault_label
from fleetlake.functions.paths import landing_date
from fleetlake.ml import model as fm
from fleetlake.ml import shapley
from fleetlake.ml.calibration import calibrated, reliability
from fleetlake.operators.indicators import fault_heatmap
from fleetlake.plans import sql
from fleetlake.plans.layer_jobs import silver_frame, silver_sql
from fleetlake.schemas import FEATURES, LABEL, TELEMETRY
from fleetlake.sources.staging import staged
from fleetlake.sources.tables import read_table, write_table

NUM_TREES = 10
MAX_DEPTH = 5
BACKGROUND_ROWS = 100
CRITICAL_CLASS = 2
SCORED_TABLE = "telemetry_scored"
PROMOTED_SCORES_TABLE = "telemetry_scored_promoted"
#: Sizes of the forests that compete for promotion.
CANDIDATE_TREES = (10, 100)
#: Held-out buckets from this one on judge a calibration, the others make it.
JUDGED_BUCKETS = 90


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with their key, ``bucket`` and ``split``."""
    silver = silver_frame(spark, tables_dir, TELEMETRY, keep=fm.KEY)
    return fm.keyed_split(fm.model_rows(silver))


def _test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_frame(spark, tables_dir).where(F.col("split") == "test")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model row's key, md5 bucket and split."""
    use_utc(spark)
    return model_frame(spark, tables_dir).select(*fm.KEY, "bucket", "split")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete labelled feature rows packed into one vector (shown as an array) per row."""
    use_utc(spark)
    silver = silver_frame(spark, tables_dir, TELEMETRY)
    rows = fm.model_rows(silver).select(*FEATURES, LABEL)
    packed = fm.assemble(rows, FEATURES, "features")
    return packed.select(vector_to_array("features").alias("features"), LABEL)


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_rows(spark, tables_dir).withColumn("prediction", fault_label())


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test rows whose threshold label equals the device's fault code."""
    use_utc(spark)
    return fm.accuracy(_rule_scored(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the threshold label on test rows."""
    use_utc(spark)
    return fm.classification_report(_rule_scored(spark, tables_dir))


def background(frame: DataFrame, n: int = BACKGROUND_ROWS, features: Sequence[str] = FEATURES) -> list[tuple]:
    """Feature values of the ``n`` train rows with the smallest key md5 (a bounded top-k)."""
    train = frame.where(F.col("split") == "train")
    ordered = train.orderBy(fm.row_key_md5(), *fm.KEY).limit(n)
    return [tuple(float(v) for v in r) for r in ordered.select(*features).collect()]


def critical_rule_scorer() -> shapley.TreeScorer:
    limits = {"temperature": CRITICAL_LIMITS[0], "vibration": CRITICAL_LIMITS[1]}
    return shapley.threshold_scorer(limits, FEATURES)


def shapley_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Shapley contributions of each feature to each test row's critical-rule score."""
    use_utc(spark)
    frame = model_frame(spark, tables_dir)
    test = frame.where(F.col("split") == "test")
    with jit_sized_codegen(spark):
        return staged(shapley.explain(test, critical_rule_scorer(), background(frame), fm.KEY), "explained")


def shapley_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute contribution to the critical-rule score."""
    return shapley.summarize(shapley_values(spark, tables_dir))


# ---------------------------------------------------------------------------
# Random forest
# ---------------------------------------------------------------------------


def _stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model rows on disk: fits and counts read them several times, and memory is left to the fits."""
    return staged(model_frame(spark, tables_dir).select(*fm.KEY, *FEATURES, LABEL, "bucket", "split"), "model-rows")


def _log_forest(
    spark: SparkSession, tables_dir: str, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, frame: DataFrame | None = None
) -> str:
    """Fit a forest on the train rows, measure its accuracy on the test rows, save and log it; returns the run's id.

    ``frame`` holds the stored model rows, if the caller has them already.
    """
    frame = _stored_rows(spark, tables_dir) if frame is None else frame
    model = fm.train_forest(frame.where(F.col("split") == "train"), FEATURES, LABEL, num_trees, max_depth, fm.SEED)
    counts = frame.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    scored = fm.predict(model, frame.where(F.col("split") == "test"))
    acc = fm.accuracy(scored).first()["accuracy"]
    params = {"features": FEATURES, "label": LABEL, "num_trees": num_trees, "max_depth": max_depth, "seed": fm.SEED}
    metrics = {"n_train": counts["n_train"], "n_test": counts["n_test"], "accuracy": acc}
    return fm.log_run(spark, model, params, metrics, data_source=tables_dir.rstrip("/"))


def train_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on train rows, measure test accuracy, save and log the run."""
    use_utc(spark)
    run_id = _log_forest(spark, tables_dir)  # before the runs are listed
    runs = fm.read_runs(spark).where(F.col("run_id") == run_id)
    return runs.select("run_id", "num_trees", "seed", "features", "label", "n_train", "n_test", "accuracy")


def saved_run(
    spark: SparkSession, tables_dir: str, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, frame: DataFrame | None = None
) -> Row:
    """The latest logged fault model for these tables and settings, trained now if there is none."""
    runs = fm.read_runs(spark).where(
        (F.col("data_source") == tables_dir.rstrip("/"))
        & (F.col("num_trees") == num_trees)
        & (F.col("max_depth") == max_depth)
        & (F.col("seed") == fm.SEED)
        & (F.col("purpose") == fm.FAULT)
    )
    latest = runs.orderBy(F.col("logged_at").desc()).first()
    return latest or fm.find_run(spark, _log_forest(spark, tables_dir, num_trees, max_depth, frame))


def saved_model(spark: SparkSession, tables_dir: str) -> tuple[str, PipelineModel]:
    """Folder and model of the latest run with the usual settings, trained now if there is none."""
    path = saved_run(spark, tables_dir).model_path
    return path, fm.load_model(path)


def predict_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class and class probabilities of every test row."""
    use_utc(spark)
    _, model = saved_model(spark, tables_dir)
    scored = fm.predict(model, _test_rows(spark, tables_dir))
    return scored.select(*fm.KEY, LABEL, "prediction", "probability")


def evaluate_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the forest on test rows."""
    use_utc(spark)
    _, model = saved_model(spark, tables_dir)
    return fm.classification_report(fm.predict(model, _test_rows(spark, tables_dir)))


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the forest."""
    use_utc(spark)
    _, model = saved_model(spark, tables_dir)
    return fm.importances(spark, model, FEATURES)


def forest_critical_scorer(spark: SparkSession, model_path: str, model: PipelineModel) -> shapley.TreeScorer:
    """The forest's critical-fault probability, from the tree nodes in the saved model's own folder."""
    last = len(model.stages) - 1
    folder = f"{model_path}/stages/{last}_{model.stages[last].uid}"
    return shapley.forest_scorer(spark, folder, FEATURES, CRITICAL_CLASS)


def explain_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Shapley contributions to each test row's predicted critical-fault probability."""
    use_utc(spark)
    path, model = saved_model(spark, tables_dir)
    frame = model_frame(spark, tables_dir)
    test = frame.where(F.col("split") == "test")
    with jit_sized_codegen(spark):
        return staged(shapley.explain(test, forest_critical_scorer(spark, path, model), background(frame), fm.KEY), "explained")


def model_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and log a run, then list the runs with its settings; tuning keeps runs of its own."""
    train_fault_model(spark, tables_dir)
    usual = (F.col("num_trees") == NUM_TREES) & (F.col("max_depth") == MAX_DEPTH) & (F.col("purpose") == fm.FAULT)
    return fm.read_runs(spark).where(usual).select("run_id", "model_path", "features", "label", "num_trees", "accuracy")


def scored_telemetry(spark: SparkSession, tables_dir: str, model: PipelineModel) -> DataFrame:
    silver = silver_frame(spark, tables_dir, TELEMETRY)
    complete = silver.dropna(how="any", subset=list(FEATURES))
    return fm.predict(model, complete)


def score_telemetry_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all complete silver telemetry with the saved model; publish ``telemetry_scored``."""
    use_utc(spark)
    _, model = saved_model(spark, tables_dir)
    scored = scored_telemetry(spark, tables_dir, model)
    write_table(scored, SCORED_TABLE)
    return read_table(spark, SCORED_TABLE, scored.columns)


def promote_run(spark: SparkSession, tables_dir: str, run_id: str) -> None:
    """Promote a logged fault model, whatever its settings: score all telemetry with it, then record it as promoted.

    Nothing is trained.  An unknown run is an error and changes nothing.
    """
    use_utc(spark)
    model = fm.load_model(fm.find_run(spark, run_id).model_path)
    write_table(scored_telemetry(spark, tables_dir, model), PROMOTED_SCORES_TABLE)
    fm.promote(spark, run_id)


def promote_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a small and a large logged forest on the same held-out rows and promote the better one.

    The higher accuracy wins, on ties the smaller forest.
    """
    use_utc(spark)
    frame = _stored_rows(spark, tables_dir)
    test = frame.where(F.col("split") == "test")
    rows = []
    for trees in CANDIDATE_TREES:
        run = saved_run(spark, tables_dir, trees, frame=frame)
        result = fm.accuracy(fm.predict(fm.load_model(run.model_path), test)).first()
        rows.append((run.run_id, trees, result["n"], result["accuracy"]))
    best = max(rows, key=lambda r: (r[3], -r[1]))[0]
    promote_run(spark, tables_dir, best)
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "run_id string, num_trees int, n_test long, accuracy double, promoted boolean")


def calibrate_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrate the forest's probabilities on half of the held-out rows; judge them on the other half.

    Per class and tenth of calibrated probability: rows, mean probability and
    the share of rows that really are of the class.  The forest with its
    calibration is saved and logged as a run of its own.
    """
    use_utc(spark)
    run = saved_run(spark, tables_dir)
    held_out = _test_rows(spark, tables_dir).select(*fm.KEY, *FEATURES, LABEL, "bucket")
    model = calibrated(fm.load_model(run.model_path), held_out.where(F.col("bucket") < JUDGED_BUCKETS), LABEL, fm.CLASSES)
    judged = held_out.where(F.col("bucket") >= JUDGED_BUCKETS)
    settings = {name: run[name] for name in ("features", "label", "num_trees", "max_depth", "seed")}
    fm.log_run(spark, model, settings, run.asDict(), run.data_source, fm.CALIBRATED_FAULT)
    return reliability(model.transform(judged), LABEL, fm.CLASSES)


def scored_fault_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted fault rate per unit and UTC hour of day from the model's scores."""
    use_utc(spark)
    _, model = saved_model(spark, tables_dir)
    return fault_heatmap(scored_telemetry(spark, tables_dir, model), prediction="prediction")


def fault_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the saved model fares per landing day of the held-out telemetry.

    Rows the model was trained on would hide drift and are left out.  One row per landing date (from the record's path; records without one
    are left out): rows, accuracy, and the shares of rows predicted and
    labelled as faults.  A falling accuracy or a widening gap between the two
    shares says the model needs retraining.
    """
    use_utc(spark)
    _, model = saved_model(spark, tables_dir)
    rows = _test_rows(spark, tables_dir).withColumn("landing_date", landing_date("source_file"))
    scored = fm.predict(model, rows.where(F.col("landing_date").isNotNull()))
    out = scored.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"),
        F.avg((F.col("prediction") > 0).cast("double")).alias("predicted_fault_share"),
        F.avg((F.col(LABEL) > 0).cast("double")).alias("labelled_fault_share"),
    )
    return out


# Forest settings searched by the tuning job.
TUNING_GRID = ((10, 5), (20, 5), (10, 8), (20, 8))
VALIDATION_BUCKETS = (60, 80)


def tune_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-search forest size and depth; keep the best setting as a logged run.

    Each setting is fitted on train buckets below 60 and scored on buckets 60
    to 79; test rows are never used for the choice.  The best setting has the
    highest macro F1 (rare fault classes count as much as the common one),
    ties going to the smaller forest.  It is then refitted on all train rows,
    measured on the test rows and logged like a training run.  One row per
    setting; ``run_id`` is set on the kept one.
    """
    use_utc(spark)
    frame = _stored_rows(spark, tables_dir)
    train = frame.where(F.col("split") == "train")
    lo, hi = VALIDATION_BUCKETS
    fit_rows = fm.forest_input(train.where(F.col("bucket") < lo))
    val_rows = train.where((F.col("bucket") >= lo) & (F.col("bucket") < hi))
    results = []
    try:
        for trees, depth in TUNING_GRID:
            model = fm.fit_forest(fit_rows, FEATURES, LABEL, trees, depth, fm.SEED)
            report = {r["class"]: r for r in fm.classification_report(fm.predict(model, val_rows)).collect()}
            results.append((trees, depth, float(report["weighted avg"]["recall"]), float(report["macro avg"]["f1"])))
    finally:
        fit_rows.unpersist()
    best = max(results, key=lambda r: (r[3], -r[0], -r[1]))
    kept = fm.train_forest(train, FEATURES, LABEL, best[0], best[1], fm.SEED)
    test = frame.where(F.col("split") == "test")
    acc = fm.accuracy(fm.predict(kept, test)).first()["accuracy"]
    counts = frame.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    params = {"features": FEATURES, "label": LABEL, "num_trees": best[0], "max_depth": best[1], "seed": fm.SEED}
    metrics = {"n_train": counts["n_train"], "n_test": counts["n_test"], "accuracy": acc}
    run_id = fm.log_run(spark, kept, params, metrics, data_source=tables_dir.rstrip('/'))
    rows = [(t, d, a, f, (t, d) == best[:2], run_id if (t, d) == best[:2] else None) for t, d, a, f in results]
    return spark.createDataFrame(
        rows,
        "num_trees int, max_depth int, val_accuracy double, val_macro_f1 double, is_best boolean, run_id string",
    )


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

_MD5 = "md5('42:' || source_file || ':' || CAST(record_no AS VARCHAR))"
_BUCKET = f"CAST(CAST(('0x' || substr({_MD5}, 1, 8)) AS BIGINT) % 100 AS INTEGER)"

MODEL_ROWS_SQL = f"""
SELECT *, {_BUCKET} AS bucket, CASE WHEN {_BUCKET} < 80 THEN 'train' ELSE 'test' END AS split
FROM ({silver_sql(TELEMETRY, keep='source_file, record_no, ')}) s
WHERE fault_code IS NOT NULL
  AND {' AND '.join(sql.not_missing(c, True) for c in FEATURES)}
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT [temperature, vibration, power_draw] AS features, fault_code
FROM ({silver_sql(TELEMETRY)}) s
WHERE fault_code IS NOT NULL AND {' AND '.join(sql.not_missing(c, True) for c in FEATURES)}
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT source_file, record_no, bucket, split FROM ({MODEL_ROWS_SQL}) m"

_RULE_TEST = f"SELECT *, {sql.fault_rule()} AS prediction FROM ({MODEL_ROWS_SQL}) m WHERE split = 'test'"

ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = fault_code) AS n_correct,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE prediction = fault_code) AS DOUBLE) / count(*)
            ELSE 0.0 END AS accuracy
FROM ({_RULE_TEST}) t
"""

_PER_CLASS = " UNION ALL ".join(
    f"""SELECT '{c}' AS class,
        count(*) FILTER (WHERE fault_code = {c} AND prediction = {c}) AS tp,
        count(*) FILTER (WHERE prediction = {c}) AS pp,
        count(*) FILTER (WHERE fault_code = {c}) AS support
     FROM ({_RULE_TEST}) t"""
    for c in fm.CLASSES
)

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_PER_CLASS}),
m AS (SELECT class, CASE WHEN pp > 0 THEN CAST(tp AS DOUBLE) / pp ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN CAST(tp AS DOUBLE) / support ELSE 0.0 END AS recall, support FROM c),
f AS (SELECT class, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
             support FROM m),
tot AS (SELECT sum(support) AS n FROM f)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN (SELECT n FROM tot) > 0 THEN sum(precision * support) / (SELECT n FROM tot) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM tot) > 0 THEN sum(recall * support) / (SELECT n FROM tot) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM tot) > 0 THEN sum(f1 * support) / (SELECT n FROM tot) ELSE 0.0 END,
       (SELECT n FROM tot) FROM f
"""

# The critical rule only looks at temperature and vibration, so v(S) has a
# closed form over background shares: bt = share with temperature > 90,
# bv = share with vibration > 80, bb = share with either.
SHAPLEY_VALUES_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
bg AS (SELECT temperature, vibration FROM m WHERE split = 'train'
       ORDER BY {_MD5}, source_file, record_no LIMIT {BACKGROUND_ROWS}),
s AS (SELECT avg(CASE WHEN temperature > 90 THEN 1.0 ELSE 0.0 END) AS bt,
             avg(CASE WHEN vibration > 80 THEN 1.0 ELSE 0.0 END) AS bv,
             avg(CASE WHEN temperature > 90 OR vibration > 80 THEN 1.0 ELSE 0.0 END) AS bb FROM bg),
v AS (SELECT source_file, record_no, bb AS v0,
             CASE WHEN temperature > 90 THEN 1.0 ELSE bv END AS vt,
             CASE WHEN vibration > 80 THEN 1.0 ELSE bt END AS vv,
             CASE WHEN temperature > 90 OR vibration > 80 THEN 1.0 ELSE 0.0 END AS vtv
      FROM m, s WHERE split = 'test')
SELECT source_file, record_no, 'temperature' AS feature,
       (vt - v0) / 3 + (vtv - vv) / 6 + (vt - v0) / 6 + (vtv - vv) / 3 AS contribution, v0 AS base_value FROM v
UNION ALL
SELECT source_file, record_no, 'vibration', (vv - v0) / 3 + (vtv - vt) / 6 + (vv - v0) / 6 + (vtv - vt) / 3, v0 FROM v
UNION ALL
SELECT source_file, record_no, 'power_draw', 0.0, v0 FROM v
"""

SHAPLEY_SUMMARY_SQL = f"""
SELECT feature, avg(abs(contribution)) AS mean_abs_contribution, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature) AS INTEGER) AS rank
FROM ({SHAPLEY_VALUES_SQL}) x GROUP BY feature
"""
