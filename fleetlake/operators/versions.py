"""File-version selection.

A landing path can be rewritten: the same ``source_file`` then appears with a
later ``file_modified`` and different content.  The landing tree itself only
holds the latest version of each path, while an append-only ingest keeps the
first version it saw.

Most paths are never rewritten, so only rewritten paths need a check.  The
per-path version range is aggregated map-side first (a path with many
records costs nothing extra), reduced to the rewritten paths, and joined to
the records: broadcast when that list is within the checked bound - the
records are then never shuffled - and a shuffle join otherwise, where
adaptive execution splits a path whose records are heavily skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged


def _keep_version(records: DataFrame, which: str, keys: Sequence[str]) -> DataFrame:
    per_path = records.groupBy(*keys).agg(
        F.min("file_modified").alias("_first"), F.max("file_modified").alias("_latest")
    )
    rewritten = per_path.where(F.col("_first") != F.col("_latest")).select(
        *[F.col(k).alias(f"_rewritten_{k}") for k in keys], F.col(which).alias("_keep_modified")
    )
    if not records.isStreaming:
        # Listed once; sizing and joining it then read the short list, not the records.
        rewritten = broadcast_if_small(staged(rewritten, "rewritten-paths"))
    cond = reduce(lambda a, b: a & b, [records[k] == rewritten[f"_rewritten_{k}"] for k in keys])
    joined = records.join(rewritten, cond, "left")
    kept = joined.where(
        F.col("_keep_modified").isNull() | (F.col("file_modified") == F.col("_keep_modified"))
    )
    return kept.select([records[c] for c in records.columns])


def latest_versions(records: DataFrame, keys: Sequence[str] = ("source_file",)) -> DataFrame:
    """Records of each path's latest version (greatest ``file_modified``).

    ``keys`` identify a path; add a domain column when several landing trees
    are processed together.
    """
    return _keep_version(records, "_latest", keys)


def first_versions(records: DataFrame, keys: Sequence[str] = ("source_file",)) -> DataFrame:
    """Records of each path's first version (smallest ``file_modified``)."""
    return _keep_version(records, "_first", keys)
