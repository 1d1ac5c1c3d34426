"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.staging import staged


def _hook(edges: DataFrame, of: str, other: str) -> DataFrame:
    """Each edge with the least vertex that ``of`` or one of its neighbours ``other`` names."""
    least = edges.groupBy(of).agg(F.least(F.min(other), F.col(of)).alias("least"))
    return edges.join(least, of)


def components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its least vertex) for every vertex of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: every vertex hands its least
    neighbour to its larger neighbours, then to its smaller ones.  Each step is
    one aggregation and one join, so a vertex with very many edges is no
    burden for a single task, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    known = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = known.union(known.select("b", "a"))
        stars = _hook(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hooked = _hook(stars, "a", "b")
        known = staged(
            hooked.select("a", F.col("least").alias("b")).union(hooked.select("b", "least")).where("a != b").distinct(), "components"
        )
        state = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return known.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(known.select("b", "b").distinct())
