"""Join helpers: broadcast a side only after checking its size.

Broadcasting copies a table to every executor; it is only safe for a side
whose size is known to be small.  ``broadcast_if_small`` counts the side's
rows - stopping as soon as the bound is exceeded - and marks it for
broadcast only within the bound.  Beyond it the join stays a shuffle join,
which adaptive execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_KEY = "spark.fleetlake.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else unchanged."""
    if df.isStreaming:
        return df
    limit = max_rows or int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
