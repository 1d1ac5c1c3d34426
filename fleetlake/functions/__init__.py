"""Column-level functions: each takes and returns ``pyspark.sql.Column``.

They are plain Spark SQL expressions, so they stay inside whole-stage code
generation and work identically on batch and streaming frames.
"""

from fleetlake.functions.labels import fault_label
from fleetlake.functions.paths import landing_date, lineage_columns
from fleetlake.functions.timestamps import display_date, display_time, parse_timestamp

__all__ = [
    "display_date",
    "display_time",
    "fault_label",
    "landing_date",
    "lineage_columns",
    "parse_timestamp",
]
