"""Positions of rows in a global order, without bringing the rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.staging import staged


def in_order(df: DataFrame, by: Sequence[str], purpose: str) -> DataFrame:
    """``df`` range-sorted and staged, with ``part`` and ``at``: the sorted piece and the place in it."""
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    return staged(ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), purpose)


def running_total(ordered: DataFrame, value: str, name: str) -> DataFrame:
    """``ordered`` (from ``in_order``) with ``name``: the sum of ``value`` over all rows before.

    Each piece is summed by itself; the pieces' own totals are as many as
    there are pieces, so one task can sum them and every task can hold them.
    """
    before = (Window.unboundedPreceding, -1)
    pieces = ordered.groupBy("part").agg(F.sum(value).alias("total")).select(
        "part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("earlier")
    )
    within = F.coalesce(F.sum(value).over(Window.partitionBy("part").orderBy("at").rowsBetween(*before)), F.lit(0))
    return ordered.withColumn(name, within).join(F.broadcast(pieces), "part").withColumn(name, F.col(name) + F.col("earlier")).drop("earlier")
