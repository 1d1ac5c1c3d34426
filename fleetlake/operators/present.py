"""Presentation (gold) transforms: all-text tables with date and time first.

Gold is meant for dashboards and exports: every value is text, nulls become a
visible token, and the event time is split into a day-first date and a 24-hour
time.  Each step is a single projection, so a chain of them collapses into
one and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import display_date, display_time

UNKNOWN = "unknown"


def split_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace ``column`` by ``date`` (dd/MM/yyyy) and ``time`` (HH:mm:ss).

    The name test is case-sensitive; a frame without the column comes back
    unchanged.  Existing ``date`` or ``time`` columns are overwritten.
    """
    if column not in df.columns:
        return df
    ts = F.col(f"`{column}`")
    out = df.withColumns({"date": display_date(ts), "time": display_time(ts)})
    return out.select([F.col(f"`{c}`") for c in out.columns if c != column])


def move_to_front(df: DataFrame, columns: Sequence[str] = ("date", "time")) -> DataFrame:
    """Move ``columns`` to the front if all exist; the rest keep their order."""
    if not all(c in df.columns for c in columns):
        return df
    rest = [c for c in df.columns if c not in columns]
    return df.select([F.col(f"`{c}`") for c in (*columns, *rest)])


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to text in one projection; nulls stay null."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def fill_unknown(df: DataFrame, token: str = UNKNOWN) -> DataFrame:
    """Replace every null of an all-text frame by ``token``."""
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit(token)).alias(c) for c in df.columns])


def to_gold(silver: DataFrame) -> DataFrame:
    """Silver to gold: split the timestamp, stringify, fill nulls, date and time first."""
    return move_to_front(fill_unknown(stringify(split_timestamp(silver))))
