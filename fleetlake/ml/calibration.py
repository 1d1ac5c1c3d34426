"""Calibrated class probabilities.

A forest's probabilities rank rows well but are no rates: of the rows given
0.3, more or fewer than three in ten may be of the class.  Isotonic regression
maps them to the rates observed on rows that the forest has not learned from,
without changing their order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Decimals to which probabilities are grouped; the regression then works on at most 10,001 weighted points.
DECIMALS = 4
BINS = 10


def calibrated(model: PipelineModel, rows: DataFrame, label: str, classes: Sequence[int]) -> PipelineModel:
    """``model`` with a column ``calibrated_<class>`` per class, fitted on ``rows`` that it did not learn from."""
    scored = model.transform(rows).select(label, vector_to_array("probability").alias("p"))
    stages = list(model.stages)
    for c in classes:
        points = scored.groupBy(F.round(F.col("p")[c], DECIMALS).alias("probability")).agg(
            F.avg((F.col(label) == c).cast("double")).alias("rate"), F.count("*").cast("double").alias("weight")
        )
        fitted = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight", predictionCol=f"calibrated_{c}").fit(points)
        stages.append(fitted.setFeaturesCol("probability").setFeatureIndex(c))  # from now on of the vector of that name
    return PipelineModel(stages)


def reliability(scored: DataFrame, label: str, classes: Sequence[int], bins: int = BINS) -> DataFrame:
    """Predicted beside observed rates, per class and bin of calibrated probability."""
    reports = []
    for c in classes:
        p = F.col(f"calibrated_{c}")
        group = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
        reports.append(
            scored.groupBy(F.lit(c).alias("class"), group.alias("bin")).agg(
                F.count("*").alias("n_rows"), F.avg(p).alias("mean_probability"), F.avg((F.col(label) == c).cast("double")).alias("observed_rate")
            )
        )
    return reduce(DataFrame.unionByName, reports)
