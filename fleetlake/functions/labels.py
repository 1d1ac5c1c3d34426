"""Threshold fault label of a telemetry reading.

Class 2 (critical) when temperature > 90 or vibration > 80, else class 1
(warning) when temperature > 85 or vibration > 70, else 0.  Comparisons are
strict and use the stored values.  A null or NaN measure trips no threshold;
the NaN guard is needed because Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (temperature, vibration) limits above which a reading is a warning / critical.
WARNING_LIMITS = (85.0, 70.0)
CRITICAL_LIMITS = (90.0, 80.0)


def _above(c: Column, limit: float) -> Column:
    return (~F.isnan(c)) & (c > F.lit(limit))


def fault_label(
    temperature: Column | str = "temperature",
    vibration: Column | str = "vibration",
    warning: tuple[float, float] = WARNING_LIMITS,
    critical: tuple[float, float] = CRITICAL_LIMITS,
) -> Column:
    """0, 1 or 2 by the temperature and vibration thresholds (integer column)."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    v = F.col(vibration) if isinstance(vibration, str) else vibration
    critical_hit = F.coalesce(_above(t, critical[0]) | _above(v, critical[1]), F.lit(False))
    warning_hit = F.coalesce(_above(t, warning[0]) | _above(v, warning[1]), F.lit(False))
    return F.when(critical_hit, F.lit(2)).when(warning_hit, F.lit(1)).otherwise(F.lit(0))
