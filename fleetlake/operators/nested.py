"""Flattening of nested infrastructure change-set documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMNS = ("action", "resource_type", "resource_name", "address", "replace_reason")


def flatten_changes(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document, resource change and action.

    ``explode`` yields nothing for a null or empty list, so documents without
    changes, changes without a ``change`` struct and empty action lists give no
    rows.  A missing reason becomes empty text; other missing fields stay null.
    """
    changes = docs.select(*keep, F.explode("resource_changes").alias("_rc"))
    actions = changes.select(*keep, "_rc", F.explode("_rc.change.actions").alias("action"))
    return actions.select(
        *keep,
        "action",
        F.col("_rc.type").alias("resource_type"),
        F.col("_rc.name").alias("resource_name"),
        F.col("_rc.address").alias("address"),
        F.coalesce(F.col("_rc.action_reason"), F.lit("")).alias("replace_reason"),
    )
