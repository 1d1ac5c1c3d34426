"""Hourly sensor summaries that can be rolled up to any longer span.

Percentiles and distinct counts of a day do not follow from those of its hours,
but sketches of them do: each hour keeps a quantile sketch and a distinct-count
sketch of a few kilobytes at most, and merging them gives the figures of any
set of hours and units without reading telemetry again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.history import dated_readings
from fleetlake.schemas import FEATURES

#: Size of the quantile sketch; ranks are off by about a third of a percent.
QUANTILE_K = 800
#: Size (as a power of two) of the distinct-count sketch; counts are off by about 1.6 percent.
DISTINCT_LOG_K = 12
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_sensor_summaries(telemetry: DataFrame) -> DataFrame:
    """One row per ``measure``, ``unit_id`` and ``hour``: ``n``, and sketches of the values and of their times.

    Null and NaN measures do not count.  Readings collapse into sketches
    before they are exchanged, so a unit with many readings costs no more.
    """
    readings = dated_readings(telemetry, "power_draw")
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in FEATURES])
    values = readings.select("unit_id", "timestamp", F.inline(each)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return values.groupBy("measure", "unit_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double("value", QUANTILE_K).alias("value_sketch"),
        F.hll_sketch_agg(F.xxhash64("unit_id", "timestamp"), DISTINCT_LOG_K).alias("time_sketch"),
    )


def roll_up(hourly: DataFrame) -> DataFrame:
    """Figures per measure for each unit and day, each unit, each day and overall; what a row is not about is null."""
    rows = hourly.withColumn("day", F.to_date("hour"))
    keys = [F.col(c) for c in ("measure", "unit_id", "day")]
    measure, unit, day = keys
    groups = rows.groupingSets([[measure, unit, day], [measure, unit], [measure, day], [measure]], *keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("value_sketch", QUANTILE_K).alias("values"), F.hll_union_agg("time_sketch").alias("times")
    )
    quantiles = [F.kll_sketch_get_quantile_double("values", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return groups.select("measure", "unit_id", "day", "n", *quantiles, F.hll_sketch_estimate("times").alias("n_distinct"))
