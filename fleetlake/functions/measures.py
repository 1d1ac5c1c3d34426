"""Rounding of measures to their reporting precision."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reporting precision (decimal places) of each weather measure.
WEATHER_SCALES = {"temperature_c": 1, "humidity_pct": 1, "wind_speed_kmh": 1, "precip_mm": 2}


def round_half_even(c: Column | str, scale: int) -> Column:
    """Half-to-even rounding on the value's shortest decimal text; null and NaN stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, scale)


def round_measures(df: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Round each column named in ``scales`` to its number of decimals; others unchanged."""
    return df.withColumns({c: round_half_even(F.col(f"`{c}`"), n) for c, n in scales.items()})
