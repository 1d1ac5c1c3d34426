"""Row filters and projections of the cleaning steps.

Spark's ``dropna`` treats NaN like null in numeric columns and keeps empty
text, which is exactly the notion of a missing value used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_empty_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every column of ``subset`` (default: all) is null or NaN."""
    return df.dropna(how="all", subset=list(subset) if subset else None)


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any null or NaN among ``subset`` (default: all columns)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def filter_labelled(df: DataFrame, label: str = "fault_code") -> DataFrame:
    """Keep rows that carry a label."""
    return df.where(F.col(label).isNotNull())


def select_features(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Project onto the kept columns, the features (in order) and the label."""
    return df.select(*keep, *features, label)
