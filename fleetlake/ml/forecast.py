"""Forecasts of critical faults: the chance that a unit has one in its next hour.

Readings are summed up per unit and clock hour first.  What the forest sees of
an hour are means and maxima over the last 1 to 24 hours, which follow from
these sums, so neither the hot unit's readings nor anyone's are sorted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import use_utc
from fleetlake.ml import model as fm
from fleetlake.ml import tree_paths
from fleetlake.ml.shapley import forest_scorer
from fleetlake.operators.history import dated_readings
from fleetlake.plans.layer_jobs import silver_frame
from fleetlake.schemas import FEATURES, TELEMETRY
from fleetlake.sources.staging import staged

SPANS = (1, 3, 6, 12, 24)
RECENT = tuple(f"{measure}_{kind}_{hours}h" for measure in FEATURES for hours in SPANS for kind in ("mean", "max"))
KEY = ("unit_id", "hour")
LABEL = "critical_next_hour"
#: Forecasts start here; the forest learns from earlier readings only.
TEST_FROM = "2026-03-13 00:00:00"
NUM_TREES, MAX_DEPTH = 50, 5
#: Stands for a feature without any measure, below all real ones.
NO_MEASURE = -1e6


def hourly_history(telemetry: DataFrame) -> DataFrame:
    """Per unit and clock hour with readings: the ``RECENT`` features and ``LABEL``, null if no reading follows.

    Null and NaN measures are left out; a feature is null where none is left.
    """
    readings = dated_readings(telemetry, "power_draw").withColumn("hour", F.date_trunc("hour", "timestamp"))
    measured = {m: F.when(~F.isnan(m), F.col(m)) for m in FEATURES}
    sums = [agg(value).alias(f"{m}_{name}") for m, value in measured.items() for name, agg in (("sum", F.sum), ("n", F.count), ("max", F.max))]
    hours = readings.groupBy(*KEY).agg(*sums, F.max(F.col("fault") == 2).alias("critical"))
    hours = hours.withColumn("_at", F.unix_seconds("hour") / 3600)
    unit = Window.partitionBy("unit_id").orderBy("_at")
    features = {}
    for measure in FEATURES:
        for span in SPANS:
            recent = unit.rangeBetween(1 - span, 0)
            features[f"{measure}_mean_{span}h"] = F.try_divide(F.sum(f"{measure}_sum").over(recent), F.sum(f"{measure}_n").over(recent))
            features[f"{measure}_max_{span}h"] = F.max(f"{measure}_max").over(recent)
    next_hour = F.max("critical").over(unit.rangeBetween(1, 1))
    return hours.select(*KEY, *[features[name].alias(name) for name in RECENT], next_hour.alias(LABEL))


def _seen(rows: DataFrame) -> DataFrame:
    """Rows as the forest sees them: missing features get a value of their own."""
    return rows.fillna(NO_MEASURE, list(RECENT))


def train(history: DataFrame, before: str) -> PipelineModel:
    """A forest of shares: hours followed by a critical reading count 1, others 0, their mean is the chance.

    The next hour of every row learned from ends by ``before``.
    """
    known = history.where((F.col("hour") + F.expr("INTERVAL 2 HOURS") <= F.lit(before).cast("timestamp")) & F.col(LABEL).isNotNull())
    data = fm.dealt_by_key(_seen(known), KEY, [*RECENT, F.col(LABEL).cast("double").alias(LABEL)])
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="probability", numTrees=NUM_TREES, maxDepth=MAX_DEPTH, seed=fm.SEED
    )
    try:
        return Pipeline(stages=[VectorAssembler(inputCols=list(RECENT), outputCol="features"), forest]).fit(data)
    finally:
        data.unpersist()


def _forecast(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Forecasts with their features from ``TEST_FROM`` on, and the folder of the model, which is logged for later use."""
    history = staged(hourly_history(silver_frame(spark, tables_dir, TELEMETRY)), "forecast")
    model = train(history, TEST_FROM)
    params = {"features": RECENT, "label": LABEL, "num_trees": NUM_TREES, "max_depth": MAX_DEPTH}
    run = fm.find_run(spark, fm.log_run(spark, model, params, {}, tables_dir.rstrip("/"), fm.FORECAST))
    later = history.where(F.col("hour") >= F.lit(TEST_FROM).cast("timestamp"))
    forecasts = model.transform(_seen(later)).select(*KEY, "probability")
    return later.join(forecasts, list(KEY)), f"{run.model_path}/stages/1_{model.stages[1].uid}"


def forecast_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of a critical fault in each unit's next hour, beside what happened."""
    use_utc(spark)
    forecasts, _ = _forecast(spark, tables_dir)
    return forecasts.select(*KEY, "probability", F.col(LABEL).alias("actual"))


def explain_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each recent sensor feature adds to every forecast, exactly."""
    use_utc(spark)
    forecasts, forest = _forecast(spark, tables_dir)
    rows = forecasts.select(
        *KEY, "probability", F.array(*RECENT).alias("values"), F.array(*[F.coalesce(c, F.lit(NO_MEASURE)) for c in RECENT]).alias("seen")
    )
    explained, base = tree_paths.explain(rows, forest_scorer(spark, forest, RECENT), "seen", [*KEY, "probability", "values"])
    names = F.array(*map(F.lit, RECENT))
    each = F.arrays_zip(names.alias("feature"), F.col("values").alias("value"), F.col("contributions").alias("contribution"))
    return explained.select(*KEY, F.inline(each).alias("feature", "value", "contribution"), F.lit(base).alias("base_value"), "probability")
